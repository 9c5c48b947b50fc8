WITH {current_documents}
, o AS (
  SELECT doc->>'_id' AS growth_monitoring_obs_id, unnest(CAST(json_extract(doc, '$.obs[*]') AS JSON[])) AS e
  FROM cur WHERE doc->>'eventType' IN ('Growth Monitoring', 'Out of Area Service - Growth Monitoring')
)
SELECT growth_monitoring_obs_id, e->>'formSubmissionField' AS form_submission_field,
       json_extract_string(e, '$.values[0]') AS value
FROM o
