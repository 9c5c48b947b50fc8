WITH m AS (
  SELECT msg_id, body FROM messages
  WHERE channel IN ('sync_upload', 'stock_upload') AND json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
    AND json_type(body) = 'OBJECT'
), e AS (
  SELECT msg_id, 'client' AS kind, unnest(CAST(json_extract(body, '$.clients[*]') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(body, '$.clients[*]') AS JSON[]), 1) - 1 AS pos FROM m
  UNION ALL
  SELECT msg_id, 'event', unnest(CAST(json_extract(body, '$.events[*]') AS JSON[])),
         generate_subscripts(CAST(json_extract(body, '$.events[*]') AS JSON[]), 1) - 1 FROM m
  UNION ALL
  SELECT msg_id, 'stock', unnest(CAST(json_extract(body, '$.stocks[*]') AS JSON[])),
         generate_subscripts(CAST(json_extract(body, '$.stocks[*]') AS JSON[]), 1) - 1 FROM m
)
SELECT msg_id, kind, CAST(pos AS INTEGER) AS position,
  coalesce(json_extract_string(e, '$._id'), json_extract_string(e, '$.id')) AS doc_id,
  coalesce(json_extract_string(e, '$._rev'), json_extract_string(e, '$.revision')) AS revision,
  json_extract_string(e, '$.type') AS doc_type, json_extract_string(e, '$.baseEntityId') AS base_entity_id,
  json_extract_string(e, '$.eventType') AS event_type, CAST(e AS VARCHAR) AS doc
FROM e
