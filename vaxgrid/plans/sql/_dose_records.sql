-- Shared prefix: one row per antigen obs with its date-given and dose-number children.
members AS (
  SELECT obs_group_id, person_id,
         first(value_datetime ORDER BY obs_id) FILTER (WHERE concept_id = 1410) AS date_given,
         first(value_numeric ORDER BY obs_id) FILTER (WHERE concept_id = 1418) AS dose_value
  FROM obs WHERE obs_group_id IS NOT NULL AND concept_id IN (1410, 1418) GROUP BY 1, 2
), dr AS (
  SELECT o.obs_id, o.encounter_id, o.person_id,
         CASE o.concept_id WHEN 886 THEN 'bcg' WHEN 783 THEN 'opv' WHEN 162342 THEN 'pcv' WHEN 1685 THEN 'penta'
              WHEN 159698 THEN 'rota' WHEN 36 THEN 'measles' WHEN 162586 THEN 'mr' END AS antigen,
         m.date_given, CAST(trunc(m.dose_value) AS INTEGER) AS dose_number
  FROM obs o LEFT JOIN members m ON m.obs_group_id = o.obs_id AND m.person_id = o.person_id
  WHERE o.concept_id IN (886, 783, 162342, 1685, 159698, 36, 162586)
)
