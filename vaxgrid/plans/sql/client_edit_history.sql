WITH {current_documents}, revision AS (
  SELECT doc->>'_id' AS client_id, TRY_CAST(doc->>'serverVersion' AS BIGINT) AS server_version, [
    {'field': 'base_entity_id', 'value': doc->>'baseEntityId'}, {'field': 'date_created', 'value': doc->>'dateCreated'},
    {'field': 'zeir_id', 'value': json_extract_string(doc, '$.identifiers.ZEIR_ID')},
    {'field': 'epi_id', 'value': json_extract_string(doc, '$.identifiers."EPI ID"')},
    {'field': 'program_client_id', 'value': json_extract_string(doc, '$.identifiers."Program Client ID"')},
    {'field': 'm_zeir_id', 'value': json_extract_string(doc, '$.identifiers.M_ZEIR_ID')},
    {'field': 'first_name', 'value': doc->>'firstName'}, {'field': 'middle_name', 'value': doc->>'middleName'},
    {'field': 'last_name', 'value': doc->>'lastName'}, {'field': 'gender', 'value': doc->>'gender'},
    {'field': 'birth_date', 'value': doc->>'birthdate'}, {'field': 'death_date', 'value': doc->>'deathdate'},
    {'field': 'health_facility', 'value': json_extract_string(doc, '$.addresses[0].addressFields.address3')},
    {'field': 'residential_address', 'value': json_extract_string(doc, '$.addresses[0].addressFields.address2')},
    {'field': 'home_facility', 'value': json_extract_string(doc, '$.attributes.Home_Facility')},
    {'field': 'mother', 'value': json_extract_string(doc, '$.relationships.mother[0]')}] AS fields
  FROM parsed WHERE doc->>'_id' IS NOT NULL AND doc->>'type' = 'Client'
  QUALIFY row_number() OVER (PARTITION BY client_id, server_version ORDER BY seq DESC) = 1
), step AS (
  SELECT *, lag(fields) OVER (PARTITION BY client_id ORDER BY server_version NULLS FIRST) AS earlier FROM revision
), pair AS (
  SELECT client_id, server_version, unnest(fields) AS new, unnest(earlier) AS old FROM step WHERE earlier IS NOT NULL
)
SELECT client_id, server_version, new.field AS field, old.value AS old_value, new.value AS new_value
FROM pair WHERE new.value IS DISTINCT FROM old.value
