WITH up AS (
  SELECT msg_id, pos, e FROM (
    SELECT msg_id, unnest(CAST(json_extract(body, '$.stocks[*]') AS JSON[])) AS e,
           generate_subscripts(CAST(json_extract(body, '$.stocks[*]') AS JSON[]), 1) AS pos
    FROM messages
    WHERE channel IN ('sync_upload', 'stock_upload') AND json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
      AND json_type(body) = 'OBJECT')
), keyed AS (
  SELECT coalesce(json_extract_string(e, '$._id'), json_extract_string(e, '$.id')) AS doc_id,
         coalesce(json_extract_string(e, '$._rev'), json_extract_string(e, '$.revision')) AS rev, e, msg_id, pos
  FROM up
), latest AS (
  SELECT * FROM keyed WHERE doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY msg_id DESC, pos DESC) = 1
)
SELECT _id, _rev, type, providerid, vaccine_type_id, transaction_type, value, date_created, to_from,
       date_updated, version
FROM (SELECT DISTINCT * FROM stock) WHERE _id NOT IN (SELECT doc_id FROM latest) OR _id IS NULL
UNION ALL
SELECT doc_id, rev, json_extract_string(e, '$.type'), json_extract_string(e, '$.providerid'),
  json_extract_string(e, '$.vaccine_type_id'), json_extract_string(e, '$.transaction_type'),
  TRY_CAST(json_extract(e, '$.value') AS BIGINT), TRY_CAST(json_extract(e, '$.date_created') AS BIGINT),
  json_extract_string(e, '$.to_from'), TRY_CAST(json_extract(e, '$.date_updated') AS BIGINT),
  TRY_CAST(json_extract(e, '$.version') AS BIGINT)
FROM latest
