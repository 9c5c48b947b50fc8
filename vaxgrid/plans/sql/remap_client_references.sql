WITH {client_id_mapping},
s AS (
  SELECT seq, doc,
    CASE WHEN json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT'
         AND json_extract_string(doc, '$.type') = 'Event' THEN json_extract_string(doc, '$.baseEntityId') END AS entity
  FROM doc_store
)
SELECT s.seq,
  CASE WHEN m.generated_id IS NOT NULL THEN CAST(json_merge_patch(s.doc, json_object('baseEntityId', m.generated_id)) AS VARCHAR)
       ELSE s.doc END AS doc
FROM s LEFT JOIN mapping m ON m.original_id = s.entity
