WITH {dose_records}
, held AS (
  SELECT DISTINCT d.person_id, CASE antigen WHEN 'mr' THEN 'measles' ELSE antigen END AS antigen, dose_number
  FROM dr d JOIN encounter e ON e.encounter_id = d.encounter_id AND e.voided = 0
), kids AS (
  SELECT p.person_id, p.birthdate, DATE '2021-01-15' - p.birthdate AS age, i.identifier AS zeir_id
  FROM person p JOIN (
    SELECT * FROM patient_identifier WHERE identifier_type = 17 AND voided = 0
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY patient_identifier_id) = 1) i ON i.patient_id = p.person_id
  WHERE p.voided = 0 AND p.dead = 0 AND p.birthdate IS NOT NULL
), nxt AS (
  SELECT k.*, s.antigen, s.dose_number, s.from_days, s.to_days
  FROM kids k JOIN vaccine_schedule s ON s.last_days IS NULL OR s.last_days >= k.age
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.person_id = k.person_id AND h.antigen = s.antigen AND h.dose_number = s.dose_number)
  QUALIFY row_number() OVER (PARTITION BY k.person_id, s.antigen ORDER BY s.dose_number, s.schedule_id) = 1
), home AS (
  SELECT patient_id, location_id FROM encounter WHERE voided = 0 AND location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1
)
SELECT n.person_id, n.zeir_id, h.location_id, f.facility_name, n.antigen, n.dose_number,
       CAST(n.birthdate + CAST(n.from_days AS INTEGER) AS DATE) AS due_date,
       CASE WHEN n.age > n.to_days THEN 'overdue' ELSE 'due' END AS status, greatest(n.age - n.to_days, 0) AS days_overdue
FROM nxt n LEFT JOIN home h ON h.patient_id = n.person_id
LEFT JOIN ({clinical_facility_dimension_body}) f ON f.location_id = h.location_id
WHERE n.from_days <= n.age
