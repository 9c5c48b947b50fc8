WITH {current_documents}
, o AS (
  SELECT doc->>'_id' AS vaccination_obs_id, unnest(CAST(json_extract(doc, '$.obs[*]') AS JSON[])) AS e
  FROM cur WHERE doc->>'eventType' IN ('Vaccination', 'Out of Area Service - Vaccination')
)
SELECT vaccination_obs_id, e->>'formSubmissionField' AS form_submission_field,
       json_extract_string(e, '$.values[0]') AS value
FROM o
