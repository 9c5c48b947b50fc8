WITH seed AS (
  SELECT patient_id AS person_id, arg_min_null(identifier, patient_identifier_id) AS zeir_id
  FROM patient_identifier WHERE identifier_type = 17 GROUP BY 1
), reg AS (
  SELECT person_id,
    arg_max_null(value_datetime, obs_id) FILTER (WHERE concept_id = 163260) AS first_seen,
    arg_max_null(date_created, obs_id) FILTER (WHERE concept_id = 163260) AS registered,
    arg_max_null(location_id, obs_id) FILTER (WHERE concept_id = 163260) AS obs_location,
    arg_max_null(encounter_id, obs_id) FILTER (WHERE concept_id = 163260) AS reg_encounter,
    arg_max_null(value_coded, obs_id) FILTER (WHERE concept_id = 1572) AS birth_place,
    arg_max_null(value_coded, obs_id) FILTER (WHERE concept_id = 1396) AS hiv,
    arg_max_null(value_text, obs_id) FILTER (WHERE concept_id = 163531) AS bf_text,
    arg_max_null(value_text, obs_id) FILTER (WHERE concept_id = 160632) AS other_text
  FROM obs GROUP BY 1
), firstloc AS (
  SELECT patient_id AS person_id, arg_min_null(location_id, encounter_id) AS loc FROM encounter
  WHERE location_id IS NOT NULL GROUP BY 1
), addr AS (
  SELECT person_id, arg_max_null(a, a.person_address_id) AS a FROM (SELECT person_id, unnest(addresses) AS a FROM person)
  WHERE a.person_address_id IS NOT NULL GROUP BY 1
), nm AS (
  SELECT person_id, arg_max_null(given_name, person_name_id) AS given_name, arg_max_null(family_name, person_name_id) AS family_name
  FROM person_name GROUP BY 1
), byname AS (SELECT name, min(location_id) AS loc FROM location GROUP BY 1),
cl AS (
  SELECT location_id, parent_location, tag_ids,
         CASE WHEN lower(substr(name, 1, 3)) = 'so ' THEN substr(name, 4) ELSE name END AS sname FROM location
), cdim AS (
  SELECT a.location_id, a.sname, dd.sname AS district, pv.sname AS province
  FROM cl a LEFT JOIN cl p ON p.location_id = a.parent_location
  LEFT JOIN cl dd ON dd.location_id = CASE WHEN list_contains(a.tag_ids, 5) THEN p.parent_location
                                           WHEN list_contains(a.tag_ids, 4) THEN a.parent_location END
  LEFT JOIN cl pv ON pv.location_id = dd.parent_location
), en AS (SELECT concept_id, arg_min_null(name, concept_name_id) AS name FROM concept_name WHERE locale = 'en' GROUP BY 1),
enfs AS (SELECT concept_id, arg_min_null(name, concept_name_id) AS name FROM concept_name
         WHERE locale = 'en' AND concept_name_type = 'FULLY_SPECIFIED' GROUP BY 1),
rows AS (
  SELECT s.person_id, s.zeir_id, n.given_name AS first_name, n.family_name AS last_name, p.gender, p.birthdate AS dob,
    CASE WHEN NOT starts_with(strftime(r.first_seen, '%Y'), '00') THEN r.first_seen END AS date_first_seen,
    r.registered AS timestamp_of_registration,
    coalesce(r.obs_location, f.loc, bn.loc) AS facility_id,
    e.provider_id AS reg_provider, r.birth_place, r.hiv, r.bf_text, r.other_text, ad.a
  FROM seed s
  LEFT JOIN reg r ON r.person_id = s.person_id
  LEFT JOIN encounter e ON e.encounter_id = r.reg_encounter
  LEFT JOIN firstloc f ON f.person_id = s.person_id
  LEFT JOIN person p ON p.person_id = s.person_id
  LEFT JOIN addr ad ON ad.person_id = s.person_id
  LEFT JOIN nm n ON n.person_id = s.person_id
  LEFT JOIN byname bn ON bn.name = ad.a.address4
)
SELECT x.person_id, x.zeir_id, x.first_name, x.last_name, x.gender, x.dob, x.date_first_seen,
  x.timestamp_of_registration, x.facility_id, d.district, d.province, d.sname AS facility_name,
  CAST(x.reg_provider AS VARCHAR) AS provider_id, pr.name AS provider_name, en.name AS place_of_birth,
  CASE WHEN x.bf_text = 'Other' THEN x.other_text
       ELSE coalesce((SELECT CASE WHEN starts_with(name, 'so ') OR starts_with(name, 'we ') THEN substr(name, 4)
                                  ELSE name END FROM location WHERE uuid = x.bf_text LIMIT 1), x.bf_text) END
    AS health_facility,
  CASE WHEN x.a.address3 = 'Other' THEN x.a.address5 ELSE x.a.address3 END AS residential_area,
  enfs.name AS hiv_exposure
FROM rows x
LEFT JOIN cdim d ON d.location_id = x.facility_id
LEFT JOIN provider pr ON pr.provider_id = x.reg_provider
LEFT JOIN en ON en.concept_id = x.birth_place
LEFT JOIN enfs ON enfs.concept_id = x.hiv
WHERE x.reg_provider IS DISTINCT FROM 1
