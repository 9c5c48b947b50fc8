WITH {current_documents}
SELECT doc->>'_id' AS client_id, doc->>'serverVersion' AS server_version, doc->>'baseEntityId' AS base_entity_id,
       doc->>'dateCreated' AS date_created,
       json_extract_string(doc, '$.identifiers.ZEIR_ID') AS zeir_id,
       json_extract_string(doc, '$.identifiers."EPI ID"') AS epi_id,
       json_extract_string(doc, '$.identifiers."Program Client ID"') AS program_client_id,
       json_extract_string(doc, '$.identifiers.M_ZEIR_ID') AS m_zeir_id,
       doc->>'firstName' AS first_name, doc->>'middleName' AS middle_name, doc->>'lastName' AS last_name,
       doc->>'gender' AS gender, doc->>'birthdate' AS birth_date, doc->>'deathdate' AS death_date,
       json_extract_string(doc, '$.addresses[0].addressFields.address3') AS health_facility,
       json_extract_string(doc, '$.addresses[0].addressFields.address2') AS residential_address,
       json_extract_string(doc, '$.attributes.Home_Facility') AS home_facility,
       json_extract_string(doc, '$.relationships.mother[0]') AS mother
FROM cur WHERE doc->>'type' = 'Client'
