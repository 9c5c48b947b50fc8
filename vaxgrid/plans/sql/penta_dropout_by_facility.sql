WITH {dose_records}
, live AS (SELECT dr.* FROM dr JOIN encounter e ON e.encounter_id = dr.encounter_id AND e.voided = 0
           WHERE dr.antigen = 'penta'),
first1 AS (
  SELECT person_id, encounter_id FROM live WHERE dose_number = 1
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY date_given NULLS LAST, obs_id) = 1
), third AS (SELECT DISTINCT person_id FROM live WHERE dose_number = 3)
SELECT e.location_id, count(*) AS penta1_children, count(t.person_id) AS penta3_children,
       CAST(count(*) - count(t.person_id) AS DOUBLE) / count(*) AS dropout_rate
FROM first1 f LEFT JOIN encounter e ON e.encounter_id = f.encounter_id
LEFT JOIN third t ON t.person_id = f.person_id
GROUP BY e.location_id
