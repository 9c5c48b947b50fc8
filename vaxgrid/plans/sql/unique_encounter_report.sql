WITH r AS ({encounter_report_body})
SELECT max(encounter_id) AS encounter_id, encounter_date, person_id, zeir_id, gender, dob, mother_id, child_hiv_expo,
  max(fac_id) AS fac_id, max(fac_name) AS fac_name, max(district_id) AS district_id, max(district_name) AS district_name,
  max(province_id) AS province_id, max(province_name) AS province_name, max(provider_id) AS provider_id,
  max(provider_name) AS provider_name, child_weighed, child_weight, max(z_score) AS z_score,
  bcg1, opv0, opv1, pcv1, penta1, rota1, opv2, pcv2, penta2, rota2, opv3, pcv3, penta3, measles1, mr1, opv4,
  measles2, mr2, bcg2, vitamin_a, mebendezol
FROM r
WHERE coalesce(child_weighed, bcg1, opv0, opv1, pcv1, penta1, rota1, opv2, pcv2, penta2, rota2, opv3, pcv3, penta3,
               measles1, mr1, opv4, measles2, mr2, bcg2, vitamin_a, mebendezol) IS NOT NULL
GROUP BY zeir_id, person_id, encounter_date, child_weight, gender, dob, mother_id, child_hiv_expo, child_weighed,
  bcg1, opv0, opv1, pcv1, penta1, rota1, opv2, pcv2, penta2, rota2, opv3, pcv3, penta3, measles1, mr1, opv4,
  measles2, mr2, bcg2, vitamin_a, mebendezol
