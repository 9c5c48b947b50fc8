WITH {current_documents}
SELECT doc->>'_id' AS growth_monitoring_id, doc->>'baseEntityId' AS base_entity_id, doc->>'eventDate' AS event_date,
       doc->>'providerId' AS provider_id, doc->>'locationId' AS location_id, doc->>'dateCreated' AS date_created
FROM cur WHERE doc->>'eventType' IN ('Growth Monitoring', 'Out of Area Service - Growth Monitoring')
