WITH aefi AS (
  SELECT aefi_event_id, base_entity_id, location_id, TRY_CAST(substr(event_date, 1, 10) AS DATE) AS onset
  FROM ({view_aefi_event_body})
), given AS (
  SELECT v.base_entity_id, TRY_CAST(substr(v.event_date, 1, 10) AS DATE) AS day,
         list_sort(list(DISTINCT o.form_submission_field)) AS doses
  FROM ({view_vaccination_body}) v JOIN ({view_vaccination_obs_body}) o ON o.vaccination_obs_id = v.vaccination_id
  WHERE regexp_full_match(o.form_submission_field, 'bcg|bcg_2|opv_[0-4]|pcv_[1-3]|penta_[1-3]|rota_[12]|measles_[12]|mr_[12]')
  GROUP BY 1, 2
)
SELECT a.*, g.day AS vaccinated_on, a.onset - g.day AS days_since, g.doses
FROM aefi a LEFT JOIN given g ON g.base_entity_id = a.base_entity_id AND g.day <= a.onset
QUALIFY row_number() OVER (PARTITION BY a.aefi_event_id ORDER BY g.day DESC NULLS LAST) = 1
