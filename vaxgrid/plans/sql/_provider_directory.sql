-- Shared prefix: login to person and display name.
logins AS (
  SELECT lower(username) AS username_key, arg_min_null(person_id, provider_id) AS person_id
  FROM provider WHERE username IS NOT NULL GROUP BY 1
), pnames AS (
  SELECT person_id, arg_min_null(name, provider_id) AS pname FROM provider
  WHERE name IS NOT NULL AND person_id IS NOT NULL GROUP BY 1
), nm AS (
  SELECT person_id, coalesce(given_name, '') || ' ' || coalesce(family_name, '') AS full_name FROM person_name
  QUALIFY row_number() OVER (PARTITION BY person_id
                             ORDER BY (voided = 0) DESC, (preferred = 1) DESC, person_name_id DESC) = 1
), pd AS (
  SELECT l.username_key, l.person_id, coalesce(pnames.pname, nm.full_name) AS display_name
  FROM logins l LEFT JOIN pnames USING (person_id) LEFT JOIN nm USING (person_id)
)
