WITH {dose_records},
children AS (
  SELECT person_id, CAST(birthdate AS DATE) AS born, DATE '2021-01-15' - CAST(birthdate AS DATE) AS watched
  FROM person p WHERE voided = 0 AND birthdate <= DATE '2021-01-15'
    AND EXISTS (SELECT 1 FROM patient_identifier i WHERE i.patient_id = p.person_id AND identifier_type = 17 AND i.voided = 0)),
doses AS (SELECT DISTINCT antigen, CAST(dose_number AS INT) AS dose_number FROM vaccine_schedule),
got AS (
  SELECT person_id, CASE antigen WHEN 'mr' THEN 'measles' ELSE antigen END AS antigen, dose_number, min(CAST(date_given AS DATE)) AS day
  FROM dr WHERE CAST(date_given AS DATE) <= DATE '2021-01-15' AND encounter_id IN (SELECT encounter_id FROM encounter WHERE voided = 0)
  GROUP BY ALL),
followed AS (
  SELECT d.antigen, d.dose_number, day IS NOT NULL AS vaccinated, CASE WHEN day IS NULL THEN watched ELSE greatest(day - born, 0) END AS age
  FROM children c CROSS JOIN doses d LEFT JOIN got g ON g.person_id = c.person_id AND g.antigen = d.antigen AND g.dose_number = d.dose_number),
ages AS (
  SELECT antigen, dose_number, age, count(*) FILTER (vaccinated) AS given,
         sum(count(*)) OVER (PARTITION BY antigen, dose_number ORDER BY age DESC) AS at_risk
  FROM followed GROUP BY antigen, dose_number, age)
SELECT antigen, dose_number, CAST(age AS INT) AS age_days, CAST(at_risk AS BIGINT) AS at_risk, given,
       1 - product(1 - given / at_risk) OVER (PARTITION BY antigen, dose_number ORDER BY age) AS uptake
FROM ages WHERE given > 0
