WITH {current_documents},
sets AS ({duplicate_encounter_groups_body}),
members AS (
  SELECT s.encounter_ids, CAST(unnest(string_split(s.encounter_ids, ',')) AS BIGINT) AS encounter_id FROM sets s
), known AS (
  SELECT DISTINCT json_extract_string(doc, '$.identifiers.OPENMRS_UUID') AS uuid FROM cur
  WHERE doc->>'type' = 'Event' AND json_extract_string(doc, '$.identifiers.OPENMRS_UUID') IS NOT NULL
), flagged AS (
  SELECT m.*, e.uuid IN (SELECT uuid FROM known) AS is_known FROM members m JOIN encounter e USING (encounter_id)
), decided AS (
  SELECT f.encounter_id,
    CASE WHEN bool_or(is_known) OVER (PARTITION BY encounter_ids) THEN NOT is_known
         ELSE encounter_id <> min(encounter_id) OVER (PARTITION BY encounter_ids) END AS void
  FROM flagged f
), voided AS (SELECT DISTINCT encounter_id FROM decided WHERE void)
SELECT e.encounter_id, e.encounter_type, e.patient_id, e.location_id, e.provider_id, e.encounter_datetime,
  e.date_created, e.uuid,
  CASE WHEN v.encounter_id IS NOT NULL THEN 1 ELSE e.voided END AS voided,
  CASE WHEN v.encounter_id IS NOT NULL THEN 1 ELSE e.voided_by END AS voided_by,
  CASE WHEN v.encounter_id IS NOT NULL THEN TIMESTAMP '2021-01-15 00:00:00' ELSE e.date_voided END AS date_voided,
  CASE WHEN v.encounter_id IS NOT NULL THEN 'Duplicate Encounter from sync' ELSE e.void_reason END AS void_reason
FROM encounter e LEFT JOIN voided v USING (encounter_id)
