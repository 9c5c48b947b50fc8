WITH m AS (
  SELECT DISTINCT e.patient_id, e.location_id, e.encounter_datetime, o.concept_id, e.encounter_id
  FROM encounter e JOIN obs o ON o.encounter_id = e.encounter_id WHERE e.encounter_type = 2
), g AS (
  SELECT list_sort(list(encounter_id)) AS ids FROM m
  GROUP BY patient_id, location_id, encounter_datetime, concept_id HAVING count(*) >= 2
)
SELECT DISTINCT array_to_string(ids, ',') AS encounter_ids, CAST(len(ids) AS INTEGER) AS members FROM g
