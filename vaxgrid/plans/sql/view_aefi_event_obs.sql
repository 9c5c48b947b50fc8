WITH {current_documents}
, o AS (
  SELECT doc->>'_id' AS aefi_event_obs_id, doc->>'baseEntityId' AS base_entity_id, unnest(CAST(json_extract(doc, '$.obs[*]') AS JSON[])) AS e
  FROM cur WHERE doc->>'type' = 'Event' AND doc->>'eventType' = 'AEFI'
)
SELECT aefi_event_obs_id, base_entity_id, e->>'formSubmissionField' AS form_submission_field,
       json_extract_string(e, '$.values[0]') AS value
FROM o
