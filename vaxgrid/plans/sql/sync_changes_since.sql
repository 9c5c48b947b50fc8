WITH {current_documents}
, ev AS (
  SELECT doc->>'_id' AS event_id, TRY_CAST(doc->>'serverVersion' AS BIGINT) AS server_version,
         doc->>'baseEntityId' AS base_entity_id, doc->>'eventType' AS event_type, doc->>'locationId' AS location_id
  FROM cur WHERE doc->>'type' = 'Event'
    AND doc->>'locationId' IN (SELECT uuid FROM location WHERE location_id BETWEEN 301 AND 307)
    AND TRY_CAST(doc->>'serverVersion' AS BIGINT) > 1546300800000
)
SELECT CAST(row_number() OVER (ORDER BY server_version, event_id) AS INTEGER) AS position, *
FROM ev ORDER BY server_version, event_id LIMIT 500
