-- Shared CTE: attendance rows of the activity report at the run date 2021-01-15.
cards AS (
  SELECT person_id AS patient_id, arg_min_null(a.value, a.person_attribute_id) AS card
  FROM (SELECT person_id, unnest(attributes) AS a FROM person) WHERE a.person_attribute_type_id = 20 GROUP BY 1
), zeir AS (
  SELECT patient_id, arg_min_null(identifier, patient_identifier_id) AS zeir_id FROM patient_identifier
  WHERE identifier_type = 17 GROUP BY 1
), eligible AS (
  SELECT e.*, l.name AS location_name, p.gender, p.birthdate, z.zeir_id, c.card
  FROM encounter e JOIN location l ON l.location_id = e.location_id
  JOIN person p ON p.person_id = e.patient_id JOIN zeir z ON z.patient_id = e.patient_id
  JOIN cards c ON c.patient_id = e.patient_id
  WHERE e.voided = 0 AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id)
), first_two AS (
  SELECT * FROM eligible WHERE encounter_type = 1
  UNION ALL
  SELECT * FROM eligible v WHERE encounter_type = 4 AND EXISTS (
    SELECT 1 FROM eligible b WHERE b.encounter_type = 1 AND b.patient_id = v.patient_id
      AND b.encounter_datetime <> v.encounter_datetime)
), candidates AS (
  SELECT * FROM first_two
  UNION ALL
  SELECT * FROM eligible g WHERE encounter_type = 2 AND NOT EXISTS (
    SELECT 1 FROM first_two f WHERE f.patient_id = g.patient_id AND f.encounter_datetime = g.encounter_datetime)
), att AS (
  SELECT c.*, 12 * (2021 - year(birthdate)) + (1 - month(birthdate)) - CASE WHEN 15 < day(birthdate) THEN 1 ELSE 0 END AS age,
         lower(rtrim(gender)) IN ('m', 'male', '1') AS male, lower(rtrim(gender)) IN ('f', 'female', '2') AS female
  FROM candidates c
  QUALIFY row_number() OVER (PARTITION BY patient_id, encounter_datetime ORDER BY encounter_id) = 1
), attendance AS (
  SELECT a.encounter_id, a.zeir_id, a.patient_id, a.gender, a.birthdate, a.location_id, a.location_name,
    a.encounter_datetime AS encounter_date, a.provider_id, pr.name AS provider_name, a.card AS child_register_card_no,
    CASE WHEN age < 12 AND male THEN 1 END AS lt_12_months_male,
    CASE WHEN age < 12 AND female THEN 1 END AS lt_12_months_female,
    CASE WHEN age BETWEEN 12 AND 59 AND male THEN 1 END AS btwn_12_59_months_male,
    CASE WHEN age BETWEEN 12 AND 59 AND female THEN 1 END AS btwn_12_59_months_female,
    (SELECT max(value_boolean) FROM obs o WHERE o.encounter_id = a.encounter_id AND o.concept_id = 160636)
      AS from_outside_catchment_area
  FROM att a LEFT JOIN provider pr ON pr.provider_id = a.provider_id
)
