WITH spoken AS (
  SELECT * FROM ({view_client_body}) WHERE base_entity_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY base_entity_id ORDER BY TRY_CAST(server_version AS BIGINT) DESC NULLS LAST, client_id) = 1
), keyed AS (
  SELECT base_entity_id, mother, lower(trim(regexp_replace(first_name, '\s+', ' ', 'g'))) AS k1,
         lower(trim(regexp_replace(last_name, '\s+', ' ', 'g'))) AS k2, TRY_CAST(substr(birth_date, 1, 10) AS DATE) AS k3,
         upper(substr(gender, 1, 1)) AS k4, TRY_CAST(substr(date_created, 1, 23) AS TIMESTAMP) AS created
  FROM spoken WHERE mother <> ''
), first AS (
  SELECT base_entity_id AS merged_id,
         first_value(base_entity_id) OVER (PARTITION BY mother, k1, k2, k3, k4 ORDER BY created NULLS LAST, base_entity_id) AS kept_id
  FROM keyed WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND k4 IS NOT NULL
)
SELECT merged_id, kept_id, (SELECT count(*) FROM ({view_event_body}) e WHERE e.base_entity_id = merged_id) AS events_moved
FROM first WHERE merged_id <> kept_id
