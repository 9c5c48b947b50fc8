WITH {current_documents}
, k AS (
  SELECT doc->>'baseEntityId' AS id, json_extract_string(doc, '$.relationships.mother[0]') AS mother,
         lower(regexp_replace(trim(doc->>'firstName'), '\s+', ' ', 'g')) AS k1,
         lower(regexp_replace(trim(doc->>'lastName'), '\s+', ' ', 'g')) AS k2,
         TRY_CAST(substr(doc->>'birthdate', 1, 10) AS DATE) AS k3,
         upper(substr(doc->>'gender', 1, 1)) AS k4
  FROM cur WHERE doc->>'type' = 'Client' AND doc->>'baseEntityId' IS NOT NULL
)
SELECT a.id AS id_a, b.id AS id_b, bool_or(coalesce(a.mother = b.mother, false)) AS same_mother
FROM k a JOIN k b ON a.k1 = b.k1 AND a.k2 = b.k2 AND a.k3 = b.k3 AND a.k4 = b.k4 AND a.id < b.id
GROUP BY 1, 2
