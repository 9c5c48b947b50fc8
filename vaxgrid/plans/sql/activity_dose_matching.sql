WITH {attendance}
, {dose_records}
, doses AS (
  SELECT d.* FROM dr d JOIN encounter e ON e.encounter_id = d.encounter_id AND e.voided = 0 AND e.encounter_type = 4
), found AS (
  SELECT d.*,
    (SELECT min(a.encounter_date) FROM attendance a WHERE a.patient_id = d.person_id AND a.encounter_date = d.date_given) AS exact,
    (SELECT min(a.encounter_date) FROM attendance a
      WHERE a.patient_id = d.person_id AND CAST(a.encounter_date AS DATE) = CAST(d.date_given AS DATE)) AS daily
  FROM doses d
)
SELECT obs_id, person_id, antigen, dose_number, date_given, coalesce(exact, daily) AS encounter_date,
  CASE WHEN exact IS NOT NULL THEN 'exact' WHEN daily IS NOT NULL THEN 'date' ELSE 'none' END AS match
FROM found
