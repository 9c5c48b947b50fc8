WITH {dose_records}
, kids AS (
  SELECT person_id, birthdate FROM person
  WHERE voided = 0 AND birthdate <= DATE '2020-01-15'
    AND person_id IN (SELECT patient_id FROM patient_identifier WHERE identifier_type = 17 AND voided = 0)
), got AS (
  SELECT k.person_id, count(DISTINCT CASE antigen WHEN 'mr' THEN 'measles' ELSE antigen END || dose_number) AS n
  FROM dr d JOIN encounter e ON e.encounter_id = d.encounter_id AND e.voided = 0 JOIN kids k ON k.person_id = d.person_id
  WHERE (year(date_given) - year(birthdate)) * 12 + month(date_given) - month(birthdate)
        - CASE WHEN day(date_given) < day(birthdate) THEN 1 ELSE 0 END < 12
    AND ((antigen IN ('bcg', 'measles', 'mr') AND dose_number = 1) OR (antigen IN ('opv', 'penta') AND dose_number BETWEEN 1 AND 3))
  GROUP BY 1
), home AS (
  SELECT patient_id, location_id FROM encounter WHERE voided = 0 AND location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) = 1
)
SELECT f.district_id, f.district_name, year(k.birthdate) AS birth_year, count(*) AS children,
       count(*) FILTER (g.n = 8) AS covered, count(*) FILTER (g.n = 8) / count(*) AS coverage
FROM kids k LEFT JOIN got g ON g.person_id = k.person_id LEFT JOIN home h ON h.patient_id = k.person_id
LEFT JOIN ({clinical_facility_dimension_body}) f ON f.location_id = h.location_id
GROUP BY 1, 2, 3
