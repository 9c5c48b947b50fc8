-- The previous weight is the correlated lookup the report describes, written literally.
WITH w AS (
  SELECT e.patient_id, e.encounter_datetime, arg_max_null(o.value_numeric, o.obs_id) AS weight,
         max(CASE WHEN e.encounter_type = 2 THEN 1 ELSE 0 END) AS is_growth
  FROM encounter e JOIN obs o ON o.encounter_id = e.encounter_id AND o.concept_id = 5089 AND o.value_numeric IS NOT NULL
  WHERE e.voided = 0 GROUP BY 1, 2
), p AS (
  SELECT w.*, (SELECT o.value_numeric FROM obs o
               WHERE o.concept_id = 5089 AND o.person_id = w.patient_id AND o.obs_datetime < w.encounter_datetime
               ORDER BY o.encounter_id DESC, o.obs_id DESC LIMIT 1) AS previous_weight,
         (SELECT 12 * (2021 - year(birthdate)) + (1 - month(birthdate)) - CASE WHEN 15 < day(birthdate) THEN 1 ELSE 0 END
          FROM person WHERE person_id = w.patient_id) AS age
  FROM w
)
SELECT patient_id, encounter_datetime, weight, previous_weight,
       CASE WHEN age < 24 THEN 1 END AS weighed_0_23, CASE WHEN age BETWEEN 24 AND 59 THEN 1 END AS weighed_24_59,
       CASE WHEN is_growth = 1 AND weight - previous_weight <= 0 AND age < 24 THEN 1 END AS no_gain_0_23,
       CASE WHEN is_growth = 1 AND weight - previous_weight <= 0 AND age BETWEEN 24 AND 59 THEN 1 END AS no_gain_24_59
FROM p
