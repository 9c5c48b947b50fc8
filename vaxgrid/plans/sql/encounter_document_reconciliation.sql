WITH {current_documents}
, ev AS (
  SELECT json_extract_string(doc, '$.identifiers.OPENMRS_UUID') AS uuid, doc->>'_id' AS event_id
  FROM cur WHERE doc->>'type' = 'Event' AND json_extract_string(doc, '$.identifiers.OPENMRS_UUID') IS NOT NULL
)
SELECT 'encounter_only' AS side, e.encounter_id, e.uuid, CAST(NULL AS VARCHAR) AS event_id
FROM encounter e WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.uuid = e.uuid)
UNION ALL
SELECT 'event_only', CAST(NULL AS BIGINT), ev.uuid, ev.event_id
FROM ev WHERE NOT EXISTS (SELECT 1 FROM encounter e WHERE e.uuid = ev.uuid)
