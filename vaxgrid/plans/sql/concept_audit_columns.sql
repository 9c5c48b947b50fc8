SELECT concept_name_id, concept_id, name, locale, concept_name_type, voided, 1 AS changed_by,
       TIMESTAMP '2021-01-15 00:00:00' AS date_changed
FROM concept_name
