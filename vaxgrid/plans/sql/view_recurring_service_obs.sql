WITH {current_documents}
, o AS (
  SELECT doc->>'_id' AS recurring_service_obs_id, unnest(CAST(json_extract(doc, '$.obs[*]') AS JSON[])) AS e
  FROM cur WHERE doc->>'type' = 'Event' AND doc->>'eventType' = 'Recurring Service'
)
SELECT recurring_service_obs_id, e->>'formSubmissionField' AS form_submission_field,
       json_extract_string(e, '$.values[0]') AS value
FROM o
