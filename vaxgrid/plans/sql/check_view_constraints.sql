WITH parsed AS (
  SELECT seq, doc FROM doc_store
  WHERE json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT'
), keys AS (
  SELECT 'event' AS view_name, doc->>'_id' AS key_text FROM parsed WHERE doc->>'type' = 'Event'
  UNION ALL
  SELECT 'client', doc->>'_id' FROM parsed WHERE doc->>'type' = 'Client'
  UNION ALL
  SELECT 'birth_event_obs', id || '|' || (e->>'formSubmissionField') FROM (
    SELECT doc->>'_id' AS id, unnest(CAST(json_extract(doc, '$.obs[*]') AS JSON[])) AS e FROM parsed
    WHERE doc->>'type' = 'Event' AND doc->>'eventType' = 'Birth Registration')
)
SELECT view_name, key_text, count(*) AS occurrences FROM keys WHERE key_text IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
