WITH {current_documents},
env AS ({unpack_sync_envelopes_body}),
up AS (
  SELECT doc_id, 'upload' AS source, doc_type, base_entity_id, doc FROM env
  WHERE kind IN ('client', 'event') AND doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY msg_id DESC, position DESC) = 1
)
SELECT * FROM up
UNION ALL
SELECT doc->>'_id', 'store', doc->>'type', doc->>'baseEntityId', doc FROM cur
WHERE doc->>'_id' NOT IN (SELECT doc_id FROM up)
