WITH {current_documents}
, o AS (
  SELECT doc->>'locationId' AS location_id, TRY_CAST(substr(doc->>'eventDate', 1, 10) AS DATE) AS service_date,
         unnest(CAST(json_extract(doc, '$.obs[*]') AS JSON[])) AS e
  FROM cur WHERE doc->>'eventType' IN ('Vaccination', 'Out of Area Service - Vaccination')
)
SELECT location_id, service_date, e->>'formSubmissionField' AS field, count(*) AS doses
FROM o WHERE NOT ends_with(e->>'formSubmissionField', '_dose') GROUP BY ALL
