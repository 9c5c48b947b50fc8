WITH patients AS (SELECT DISTINCT patient_id AS person_id FROM patient_identifier),
zeir AS (SELECT patient_id AS person_id, max(identifier) AS zeir_id FROM patient_identifier
         WHERE identifier_type = 17 AND voided = 0 GROUP BY 1),
live_name AS (SELECT person_id, arg_min_null(struct_pack(given_name, middle_name, family_name), person_name_id) AS n
              FROM person_name WHERE voided = 0 GROUP BY 1),
any_name AS (SELECT person_id, arg_min_null(struct_pack(given_name, family_name), person_name_id) AS n
             FROM person_name GROUP BY 1),
mother AS (
  SELECT person_id, min(r.person_a) AS m_person_id
  FROM (SELECT person_id, unnest(relationships) AS r FROM person)
  WHERE r.person_a IN (SELECT person_id FROM any_name) GROUP BY 1
), addr AS (
  SELECT person_id, arg_min_null(a, a.person_address_id) AS a FROM (SELECT person_id, unnest(addresses) AS a FROM person)
  WHERE a.voided = 0 GROUP BY 1
), enfs AS (SELECT concept_id, arg_min_null(name, concept_name_id) AS name FROM concept_name
            WHERE locale = 'en' AND concept_name_type = 'FULLY_SPECIFIED' GROUP BY 1),
birth AS (
  SELECT o.person_id, arg_min_null(enfs.name, o.obs_id) AS birth_location
  FROM obs o JOIN enfs ON enfs.concept_id = o.value_coded WHERE o.concept_id = 1572 GROUP BY 1
)
SELECT p.person_id, z.zeir_id, ln.n.given_name AS given_name, ln.n.middle_name AS middle_name,
  ln.n.family_name AS family_name, p.gender, p.birthdate, b.birth_location,
  ad.a.state_province AS province, ad.a.county_district AS district, ad.a.address3 AS residential_area,
  ad.a.address2 AS residential_address, ad.a.address1 AS physical_landmark, ad.a.address4 AS health_facility,
  ad.a.date_created AS date_created, m.m_person_id, mn.n.given_name AS m_given_name, mn.n.family_name AS m_family_name,
  mp.birthdate AS m_birthdate, mp.gender AS m_gender
FROM person p
JOIN patients USING (person_id)
JOIN zeir z USING (person_id)
JOIN live_name ln USING (person_id)
JOIN mother m USING (person_id)
JOIN addr ad USING (person_id)
JOIN birth b USING (person_id)
LEFT JOIN person mp ON mp.person_id = m.m_person_id
LEFT JOIN any_name mn ON mn.person_id = m.m_person_id
