-- Shared CTE: client entity ids and their keyed version-4 uuids for the default secret.
ids AS (
  SELECT DISTINCT doc->>'baseEntityId' AS original_id FROM doc_store
  WHERE json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT'
    AND doc->>'type' = 'Client' AND doc->>'baseEntityId' IS NOT NULL
), hashed AS (
  SELECT original_id, sha256('registry-masking-key' || chr(31) || 'entity' || chr(31) || original_id) AS h FROM ids
), mapping AS (
  SELECT original_id,
    substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-4' || substr(h, 14, 3) || '-' ||
    ['8', '9', 'a', 'b'][(CAST(('0x' || substr(h, 17, 1)) AS INTEGER) % 4) + 1] || substr(h, 18, 3) || '-' ||
    substr(h, 21, 12) AS generated_id
  FROM hashed
)
