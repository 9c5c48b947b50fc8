-- Names are drawn at keyed indexes: (hash mod (2^40 + 1)) mod pool size, with 2^40 + 1 = 1099511627777.
WITH {current_documents}, {client_id_mapping},
pool AS (
  SELECT name AS pool_name, CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS idx
  FROM (SELECT min(trim(given_name)) AS name FROM person_name WHERE trim(given_name) <> '' GROUP BY lower(trim(given_name)))
), n AS (SELECT count(*) AS n FROM pool),
clients AS (
  SELECT DISTINCT ON (doc->>'baseEntityId') doc->>'baseEntityId' AS original_id, doc->>'firstName' AS first_name,
         doc->>'lastName' AS last_name, json_extract_string(doc, '$.relationships.mother[0]') AS mother
  FROM cur WHERE doc->>'type' = 'Client' AND doc->>'baseEntityId' IS NOT NULL
  ORDER BY doc->>'baseEntityId', TRY_CAST(doc->>'serverVersion' AS BIGINT) DESC NULLS LAST, doc->>'_id'
), keyed AS (
  SELECT c.*,
    sha256('registry-masking-key' || chr(31) || 'first' || chr(31) || c.original_id) AS h_first,
    sha256('registry-masking-key' || chr(31) || 'last' || chr(31) || c.original_id) AS h_last,
    sha256('registry-masking-key' || chr(31) || 'birth' || chr(31) || c.original_id) AS h_birth,
    sha256('registry-masking-key' || chr(31) || 'unique' || chr(31) || c.original_id) AS h_unique,
    sha256('registry-masking-key' || chr(31) || 'clinical-uuid' || chr(31) || c.original_id) AS h_uuid
  FROM clients c
), drawn AS (
  SELECT k.*,
    (CAST(('0x' || substr(h_first, 1, 15)) AS BIGINT) % 1099511627777) % n.n AS i_first,
    (CAST(('0x' || substr(h_last, 1, 15)) AS BIGINT) % 1099511627777) % n.n AS i_last, n.n
  FROM keyed k, n
), named AS (
  -- The first of three names in a row that is neither of the client's own.
  SELECT d.*,
    (SELECT arg_min(pool_name, (idx - i_first + d.n) % d.n) FROM pool WHERE (idx - i_first + d.n) % d.n < 3
       AND lower(pool_name) NOT IN (coalesce(lower(trim(d.first_name)), ''), coalesce(lower(trim(d.last_name)), ''))) AS masked_first,
    (SELECT arg_min(pool_name, (idx - i_last + d.n) % d.n) FROM pool WHERE (idx - i_last + d.n) % d.n < 3
       AND lower(pool_name) NOT IN (coalesce(lower(trim(d.first_name)), ''), coalesce(lower(trim(d.last_name)), ''))) AS masked_last
  FROM drawn d
)
SELECT x.original_id, m.generated_id AS base_entity_id,
  substr(h_uuid, 1, 8) || '-' || substr(h_uuid, 9, 4) || '-4' || substr(h_uuid, 14, 3) || '-' ||
    ['8', '9', 'a', 'b'][(CAST(('0x' || substr(h_uuid, 17, 1)) AS INTEGER) % 4) + 1] || substr(h_uuid, 18, 3) || '-' ||
    substr(h_uuid, 21, 12) AS openmrs_uuid,
  masked_first AS first_name, masked_last AS last_name,
  strftime(TIMESTAMP '2014-01-10 00:00:00'
           + to_seconds(CAST(('0x' || substr(h_birth, 1, 15)) AS BIGINT) % (1546 * 86400)), '%Y-%m-%dT%H:%M:%S.000')
    || 'Z' AS birth_date,
  CAST(10000000 + CAST(('0x' || substr(h_unique, 1, 15)) AS BIGINT) % 90000000 AS VARCHAR) AS unique_id,
  mm.generated_id AS relational_id
FROM named x
LEFT JOIN mapping m ON m.original_id = x.original_id
LEFT JOIN mapping mm ON mm.original_id = x.mother
