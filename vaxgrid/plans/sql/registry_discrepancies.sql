WITH clients AS ({view_client_body}),
names AS (
  SELECT * FROM person_name
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY voided = 0 DESC, coalesce(preferred = 1, false) DESC, person_name_id DESC) = 1),
registers AS (
  SELECT patient_id, identifier FROM patient_identifier WHERE identifier_type = 17 AND voided = 0
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY patient_identifier_id) = 1),
pairs AS (
  SELECT client_id, p.person_id, c.first_name, c.last_name, c.birth_date, c.gender AS client_gender, c.zeir_id,
         given_name, family_name, birthdate, p.gender AS person_gender, identifier
  FROM clients c JOIN person p ON c.base_entity_id = p.uuid
  LEFT JOIN names n ON n.person_id = p.person_id LEFT JOIN registers r ON r.patient_id = p.person_id),
compared AS (
  SELECT client_id, person_id, 'first_name' AS field, lower(trim(regexp_replace(first_name, '\s+', ' ', 'g'))) AS client_value,
         lower(trim(regexp_replace(given_name, '\s+', ' ', 'g'))) AS person_value FROM pairs
  UNION ALL
  SELECT client_id, person_id, 'last_name', lower(trim(regexp_replace(last_name, '\s+', ' ', 'g'))),
         lower(trim(regexp_replace(family_name, '\s+', ' ', 'g'))) FROM pairs
  UNION ALL
  SELECT client_id, person_id, 'birth_date', CAST(TRY_CAST(left(birth_date, 10) AS DATE) AS VARCHAR), CAST(CAST(birthdate AS DATE) AS VARCHAR) FROM pairs
  UNION ALL
  SELECT client_id, person_id, 'gender',
         CASE WHEN lower(trim(client_gender)) IN ('m', 'male', '1') THEN 'M' WHEN lower(trim(client_gender)) IN ('f', 'female', '2') THEN 'F' END,
         CASE WHEN lower(trim(person_gender)) IN ('m', 'male', '1') THEN 'M' WHEN lower(trim(person_gender)) IN ('f', 'female', '2') THEN 'F' END
  FROM pairs
  UNION ALL
  SELECT client_id, person_id, 'zeir_id', trim(zeir_id), trim(identifier) FROM pairs)
SELECT * FROM compared WHERE client_value <> '' AND person_value <> '' AND client_value <> person_value
