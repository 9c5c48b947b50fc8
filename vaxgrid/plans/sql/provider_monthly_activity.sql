WITH {current_documents}
, ev AS (
  SELECT lower(doc->>'providerId') AS provider_key,
         CAST(date_trunc('month', TRY_CAST(regexp_replace(doc->>'eventDate', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '')
                                           AS TIMESTAMP)) AS DATE) AS month,
         doc->>'baseEntityId' AS child, NULLIF(doc->>'locationId', '') AS loc
  FROM cur WHERE doc->>'type' = 'Event'
)
SELECT provider_key, month, count(*) AS events, count(DISTINCT child) AS children, count(DISTINCT loc) AS locations
FROM ev GROUP BY ALL
