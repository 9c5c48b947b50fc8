WITH {dose_records}, area AS (
  SELECT location_id, ancestor_id FROM ({location_ancestry_closure_body}) UNION ALL SELECT location_id, location_id FROM location
)
SELECT a.ancestor_id AS location_id, CAST(date_trunc('month', dr.date_given) AS DATE) AS month, dr.antigen,
       count(*) AS doses, count(DISTINCT dr.person_id) AS children
FROM dr JOIN encounter e ON e.encounter_id = dr.encounter_id AND e.voided = 0 JOIN area a ON a.location_id = e.location_id
WHERE dr.date_given IS NOT NULL GROUP BY ALL
