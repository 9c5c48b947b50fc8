WITH {attendance}, {dose_records},
g AS ({growth_flags_body}),
d AS (
  SELECT dr.person_id, dr.date_given,
    max(CASE WHEN antigen = 'bcg' THEN 1 END) AS bcg_dose_lt_1yr,
    max(CASE WHEN antigen = 'opv' AND dose_number = 0 THEN 1 END) AS opv_dose_0,
    max(CASE WHEN antigen = 'opv' AND dose_number = 1 THEN 1 END) AS opv_dose_1,
    max(CASE WHEN antigen = 'opv' AND dose_number = 2 THEN 1 END) AS opv_dose_2,
    max(CASE WHEN antigen = 'opv' AND dose_number = 3 THEN 1 END) AS opv_dose_3,
    max(CASE WHEN antigen = 'opv' AND dose_number = 4 THEN 1 END) AS opv_dose_4,
    max(CASE WHEN antigen = 'penta' AND dose_number = 1 THEN 1 END) AS pentavalent_dose_1,
    max(CASE WHEN antigen = 'penta' AND dose_number = 2 THEN 1 END) AS pentavalent_dose_2,
    max(CASE WHEN antigen = 'penta' AND dose_number = 3 THEN 1 END) AS pentavalent_dose_3,
    max(CASE WHEN antigen = 'pcv' AND dose_number = 1 THEN 1 END) AS pcv_dose_1,
    max(CASE WHEN antigen = 'pcv' AND dose_number = 2 THEN 1 END) AS pcv_dose_2,
    max(CASE WHEN antigen = 'pcv' AND dose_number = 3 THEN 1 END) AS pcv_dose_3,
    max(CASE WHEN antigen = 'rota' AND dose_number = 1 THEN 1 END) AS rv_dose_1,
    max(CASE WHEN antigen = 'rota' AND dose_number = 2 THEN 1 END) AS rv_dose_2,
    max(CASE WHEN antigen = 'measles' AND dose_number = 1 THEN 1 END) AS measles_mr_dose_1,
    max(CASE WHEN antigen = 'measles' AND dose_number = 2 THEN 1 END) AS measles_mr_dose_2
  FROM dr JOIN encounter e ON e.encounter_id = dr.encounter_id AND e.voided = 0 AND e.encounter_type = 4
  GROUP BY 1, 2
)
SELECT a.*, g.weighed_0_23, g.weighed_24_59, g.no_gain_0_23, g.no_gain_24_59,
  d.bcg_dose_lt_1yr, d.opv_dose_0, d.opv_dose_1, d.opv_dose_2, d.opv_dose_3, d.opv_dose_4, d.pentavalent_dose_1,
  d.pentavalent_dose_2, d.pentavalent_dose_3, d.pcv_dose_1, d.pcv_dose_2, d.pcv_dose_3, d.rv_dose_1, d.rv_dose_2,
  d.measles_mr_dose_1, CAST(NULL AS INTEGER) AS immunised_fully, d.measles_mr_dose_2
FROM attendance a
LEFT JOIN g ON g.patient_id = a.patient_id AND g.encounter_datetime = a.encounter_date
LEFT JOIN d ON d.person_id = a.patient_id AND d.date_given = a.encounter_date
