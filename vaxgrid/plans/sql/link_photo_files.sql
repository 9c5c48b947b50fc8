WITH files AS (
  SELECT DISTINCT json_extract_string(body, '$.fileName') AS file_name FROM messages
  WHERE channel = 'image_upload' AND json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
    AND regexp_matches(lower(json_extract_string(body, '$.fileName')), '\.(jpg|png)$')
), matched AS (
  SELECT DISTINCT i.patient_id AS person_id, f.file_name FROM files f
  JOIN patient_identifier i ON i.identifier = regexp_replace(f.file_name, '\.(jpg|png|JPG|PNG|Jpg|Png|jPg|jpG|pNg|pnG|JPg|jPG|PNg|pNG)$', '')
), best AS (SELECT person_id, max(file_name) AS value FROM matched GROUP BY 1),
photos AS (
  SELECT person_id, min(a.person_attribute_id) AS person_attribute_id
  FROM (SELECT person_id, unnest(attributes) AS a FROM person) WHERE a.person_attribute_type_id = 29 GROUP BY 1
)
SELECT b.person_id, p.person_attribute_id, CAST(29 AS BIGINT) AS person_attribute_type_id, b.value,
       p.person_attribute_id IS NULL AS is_new
FROM best b LEFT JOIN photos p USING (person_id)
