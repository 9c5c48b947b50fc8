-- Trailing commas are not JSON; DuckDB's json_valid accepts them, so they are rejected here explicitly.
-- Shared prefix: store rows that parse as JSON objects, and the winning revision per _id.
parsed AS (
  SELECT seq, doc FROM doc_store WHERE json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT'
), cur AS (
  SELECT * FROM parsed WHERE doc->>'_id' IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY doc->>'_id'
    ORDER BY coalesce(TRY_CAST(doc->>'serverVersion' AS BIGINT), -9223372036854775808) DESC, seq DESC) = 1
)
