WITH m AS (
  SELECT msg_id, body FROM messages
  WHERE channel = 'child_names' AND json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
    AND json_type(body) = 'ARRAY'
), items AS (
  SELECT msg_id, list_transform(
           list_filter(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e, '$.child') = 'OBJECT'),
           lambda e: coalesce(json_extract_string(e, '$.child.fullName'),
                              coalesce(json_extract_string(e, '$.child.firstName'), '') || ' ' ||
                              coalesce(json_extract_string(e, '$.child.lastName'), ''))) AS children
  FROM m
)
SELECT msg_id, children, CAST(len(children) AS INTEGER) AS count FROM items
