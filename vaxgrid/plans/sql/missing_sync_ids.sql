WITH req AS (
  SELECT msg_id, body FROM messages
  WHERE channel = 'sync_validate' AND json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
    AND json_type(body) = 'OBJECT'
), claims AS (
  SELECT msg_id, 'client' AS kind, unnest(CAST(json_extract(body, '$.clients[*]') AS JSON[])) AS e FROM req
  UNION ALL
  SELECT msg_id, 'event', unnest(CAST(json_extract(body, '$.events[*]') AS JSON[])) FROM req
), parsed AS (
  SELECT doc FROM doc_store WHERE json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT'
), held AS (
  SELECT 'client' AS kind, doc->>'baseEntityId' AS id FROM parsed WHERE doc->>'type' = 'Client'
  UNION SELECT 'event', doc->>'_id' FROM parsed WHERE doc->>'type' = 'Event'
  UNION SELECT 'event', doc->>'formSubmissionId' FROM parsed WHERE doc->>'type' = 'Event'
)
SELECT DISTINCT c.msg_id, c.kind, json_extract_string(c.e, '$') AS id FROM claims c
WHERE json_type(c.e) = 'VARCHAR'
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.kind = c.kind AND h.id = json_extract_string(c.e, '$'))
