WITH m AS (
  SELECT msg_id, body FROM messages
  WHERE channel = 'contact_status' AND json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), e AS (
  SELECT msg_id, unnest(CAST(json_extract(body, '$.results[*]') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(body, '$.results[*]') AS JSON[]), 1) - 1 AS pos
  FROM m
), r AS (
  SELECT msg_id, CAST(pos AS INTEGER) AS position, json_extract_string(e, '$.uuid') AS rapidproid,
    CASE WHEN json_type(e, '$.blocked') = 'BOOLEAN' THEN CAST(json_extract(e, '$.blocked') AS BOOLEAN) END AS blocked,
    CASE WHEN json_type(e, '$.stopped') = 'BOOLEAN' THEN CAST(json_extract(e, '$.stopped') AS BOOLEAN) END AS stopped
  FROM e
)
SELECT *, CAST(json_object('resonse', json_merge_patch('{}', json_object('rapidproid', rapidproid, 'blocked', blocked,
                                                                          'stopped', stopped))) AS VARCHAR) AS payload
FROM r
