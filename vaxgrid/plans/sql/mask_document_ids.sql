SELECT seq,
  CASE WHEN json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT' THEN
    CAST(json_merge_patch(json_merge_patch(doc,
      CASE WHEN json_exists(doc, '$._id') THEN json_object('_id', md5(doc->>'_id')) ELSE '{}' END),
      CASE WHEN json_exists(doc, '$._rev') THEN json_object('_rev', '1-version') ELSE '{}' END) AS VARCHAR)
  ELSE doc END AS doc
FROM doc_store
