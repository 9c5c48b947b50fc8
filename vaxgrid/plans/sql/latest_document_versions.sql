WITH parsed AS (
  SELECT seq, doc FROM doc_store
  WHERE json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT' AND json_type(doc, '$._id') = 'VARCHAR'
)
SELECT doc->>'_id' AS doc_id,
       arg_max_null(seq, (coalesce(TRY_CAST(doc->>'serverVersion' AS BIGINT), -9223372036854775808), seq)) AS seq,
       arg_max_null(doc->>'_rev', (coalesce(TRY_CAST(doc->>'serverVersion' AS BIGINT), -9223372036854775808), seq)) AS rev,
       arg_max_null(doc->>'type', (coalesce(TRY_CAST(doc->>'serverVersion' AS BIGINT), -9223372036854775808), seq)) AS doc_type,
       arg_max_null(TRY_CAST(doc->>'serverVersion' AS BIGINT),
               (coalesce(TRY_CAST(doc->>'serverVersion' AS BIGINT), -9223372036854775808), seq)) AS server_version,
       count(*) AS versions,
       arg_max_null(doc, (coalesce(TRY_CAST(doc->>'serverVersion' AS BIGINT), -9223372036854775808), seq)) AS doc
FROM parsed GROUP BY 1
