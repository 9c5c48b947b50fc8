WITH s AS (SELECT DISTINCT ON (_id, _rev) * FROM stock)
SELECT _id, _rev, lower(trim(providerid)) AS provider_key, vaccine_type_id, date_created, value,
  CAST(sum(coalesce(value, 0)) OVER (
    PARTITION BY lower(trim(providerid)), vaccine_type_id
    ORDER BY date_created NULLS FIRST, date_updated NULLS FIRST, _id NULLS FIRST, _rev NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM s
