WITH {current_documents}
SELECT doc->>'_id' AS event_id, doc->>'serverVersion' AS server_version, doc->>'formSubmissionId' AS form_submission_id,
       doc->>'baseEntityId' AS base_entity_id, doc->>'eventDate' AS event_date, doc->>'eventType' AS event_type,
       doc->>'providerId' AS provider_id, doc->>'locationId' AS location_id, doc->>'dateCreated' AS date_created,
       json_extract_string(doc, '$.identifiers.OPENMRS_UUID') AS uuid
FROM cur WHERE doc->>'type' = 'Event'
