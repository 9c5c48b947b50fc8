WITH {current_documents}
SELECT doc->>'_id' AS aefi_event_id, doc->>'baseEntityId' AS base_entity_id, doc->>'eventDate' AS event_date,
       doc->>'providerId' AS provider_id, doc->>'locationId' AS location_id, doc->>'dateCreated' AS date_created
FROM cur WHERE doc->>'type' = 'Event' AND doc->>'eventType' = 'AEFI'
