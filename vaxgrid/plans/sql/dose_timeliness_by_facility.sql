WITH {dose_records}
, given AS (
  SELECT d.*, e.location_id, CASE antigen WHEN 'mr' THEN 'measles' ELSE antigen END AS kind
  FROM dr d JOIN encounter e ON e.encounter_id = d.encounter_id AND e.voided = 0
  WHERE date_given IS NOT NULL AND dose_number IS NOT NULL
), once AS (
  SELECT * FROM given QUALIFY row_number() OVER (PARTITION BY person_id, kind, dose_number ORDER BY date_given, obs_id) = 1
), aged AS (
  SELECT o.location_id, CAST(date_trunc('month', o.date_given) AS DATE) AS month,
         CAST(o.date_given AS DATE) - p.birthdate AS age, s.from_days, s.to_days
  FROM once o JOIN person p ON p.person_id = o.person_id AND p.birthdate IS NOT NULL
  JOIN (SELECT * FROM vaccine_schedule QUALIFY row_number() OVER (PARTITION BY antigen, dose_number ORDER BY schedule_id) = 1) s
    ON s.antigen = o.kind AND s.dose_number = o.dose_number
)
SELECT location_id, month, count(*) AS doses, count(*) FILTER (age < from_days) AS early_doses,
  count(*) FILTER (age BETWEEN from_days AND to_days) AS timely_doses,
  count(*) FILTER (age >= from_days AND age > to_days) AS late_doses,
  count(*) FILTER (age BETWEEN from_days AND to_days) / count(*) AS timely_share
FROM aged GROUP BY location_id, month
