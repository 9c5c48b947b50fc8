SELECT location_id, CAST(date_trunc('month', encounter_datetime) AS DATE) AS month, count(*) AS encounters,
       CAST(count(DISTINCT patient_id) AS DOUBLE) AS children_approx
FROM encounter WHERE voided = 0 GROUP BY ALL
