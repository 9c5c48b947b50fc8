WITH {dose_records}
, live AS (SELECT dr.* FROM dr JOIN encounter e ON e.encounter_id = dr.encounter_id AND e.voided = 0)
SELECT person_id, count(DISTINCT antigen || '_' || coalesce(CAST(dose_number AS VARCHAR), '')) AS doses,
       list_sort(list_distinct(list(antigen || '_' || coalesce(CAST(dose_number AS VARCHAR), '')))) AS doses_given,
       min(date_given) AS first_dose, max(date_given) AS last_dose
FROM live GROUP BY person_id
