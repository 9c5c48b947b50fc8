-- Masked values come from the masked metadata; attributes from keyed hashes of (attribute, entity id).
WITH meta AS ({mask_client_metadata_body}),
s AS (
  SELECT seq, doc,
    CASE WHEN json_valid(doc) AND NOT regexp_matches(doc, ',\s*[}\]]') AND json_type(doc) = 'OBJECT'
         AND json_extract_string(doc, '$.type') = 'Client' THEN json_extract_string(doc, '$.baseEntityId') END AS entity
  FROM doc_store
), j AS (
  SELECT s.*, m.*, coalesce(s.entity, CAST(s.seq AS VARCHAR)) AS akey FROM s JOIN meta m ON m.original_id = s.entity
), h AS (
  SELECT j.*,
    sha256('registry-masking-key' || chr(31) || 'attr:Child_Register_Card_Number' || chr(31) || akey) AS h_card,
    sha256('registry-masking-key' || chr(31) || 'attr:Birth_Certificate' || chr(31) || akey) AS h_cert,
    sha256('registry-masking-key' || chr(31) || 'attr:Father_NRC_Number' || chr(31) || akey) AS h_nrc,
    sha256('registry-masking-key' || chr(31) || 'attr:CHW_Phone_Number' || chr(31) || akey) AS h_phone,
    sha256('registry-masking-key' || chr(31) || 'attr:Patient Image' || chr(31) || akey) AS h_img,
    sha256('registry-masking-key' || chr(31) || 'attr:Home_Facility' || chr(31) || akey) AS h_home,
    sha256('registry-masking-key' || chr(31) || 'attr:CHW_Name' || chr(31) || akey) AS h_chw
  FROM j
), v AS (
  SELECT h.*,
    CAST(10000000 + CAST(('0x' || substr(h_card, 1, 15)) AS BIGINT) % 90000000 AS VARCHAR) AS a_card,
    CAST(10000 + CAST(('0x' || substr(h_cert, 1, 15)) AS BIGINT) % 90000 AS VARCHAR) AS a_cert,
    CAST(100000000 + CAST(('0x' || substr(h_nrc, 1, 15)) AS BIGINT) % 899100000 AS VARCHAR) AS a_nrc,
    '0' || CAST(10000000 + CAST(('0x' || substr(h_phone, 1, 15)) AS BIGINT) % 90000000 AS VARCHAR) AS a_phone,
    list_transform([h_img, h_home, h_chw], lambda x: substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-4' ||
      substr(x, 14, 3) || '-' || ['8', '9', 'a', 'b'][(CAST(('0x' || substr(x, 17, 1)) AS INTEGER) % 4) + 1] ||
      substr(x, 18, 3) || '-' || substr(x, 21, 12)) AS a_uuids
  FROM h
), edited AS (
  SELECT v.seq,
    json_merge_patch(doc, json_object(
      'baseEntityId', base_entity_id, 'birthdate', birth_date, 'firstName', first_name, 'lastName', last_name)) AS d0,
    v.*
  FROM v
), fixed AS (
  -- Keys that were absent must stay absent: remove what the patch added.
  SELECT e.*,
    CAST(json_merge_patch(e.d0, json_object(
      'baseEntityId', CASE WHEN json_exists(doc, '$.baseEntityId') THEN base_entity_id END,
      'birthdate', CASE WHEN json_exists(doc, '$.birthdate') THEN birth_date END,
      'firstName', CASE WHEN json_exists(doc, '$.firstName') THEN first_name END,
      'lastName', CASE WHEN json_exists(doc, '$.lastName') THEN last_name END)) AS JSON) AS d1
  FROM edited e
), nested AS (
  SELECT f.seq, f.doc,
    json_merge_patch(f.d1, json_object(
      'identifiers', CASE WHEN json_type(f.doc, '$.identifiers') = 'OBJECT' THEN json_merge_patch('{}', json_object(
          'OPENMRS_UUID', CASE WHEN json_exists(f.doc, '$.identifiers.OPENMRS_UUID') THEN f.openmrs_uuid END,
          'M_ZEIR_ID', CASE WHEN json_exists(f.doc, '$.identifiers.M_ZEIR_ID') THEN f.unique_id END,
          'ZEIR_ID', CASE WHEN json_exists(f.doc, '$.identifiers.ZEIR_ID') THEN f.unique_id END))
          ELSE json_extract(f.doc, '$.identifiers') END,
      'attributes', CASE WHEN json_type(f.doc, '$.attributes') = 'OBJECT' THEN json_merge_patch('{}', json_object(
          'Child_Register_Card_Number', CASE WHEN json_exists(f.doc, '$.attributes.Child_Register_Card_Number') THEN f.a_card END,
          'Birth_Certificate', CASE WHEN json_exists(f.doc, '$.attributes.Birth_Certificate') THEN f.a_cert END,
          'Father_NRC_Number', CASE WHEN json_exists(f.doc, '$.attributes.Father_NRC_Number') THEN f.a_nrc END,
          'CHW_Phone_Number', CASE WHEN json_exists(f.doc, '$.attributes.CHW_Phone_Number') THEN f.a_phone END,
          'Patient Image', CASE WHEN json_exists(f.doc, '$.attributes."Patient Image"') THEN f.a_uuids[1] END,
          'Home_Facility', CASE WHEN json_exists(f.doc, '$.attributes.Home_Facility') THEN f.a_uuids[2] END,
          'CHW_Name', CASE WHEN json_exists(f.doc, '$.attributes.CHW_Name') THEN f.a_uuids[3] END))
          ELSE json_extract(f.doc, '$.attributes') END,
      'relationships', CASE WHEN json_type(f.doc, '$.relationships.mother') = 'ARRAY'
                             AND json_array_length(f.doc, '$.relationships.mother') > 0 THEN json_object('mother',
          to_json(list_concat([CASE WHEN f.relational_id IS NULL THEN 'null'::JSON ELSE to_json(f.relational_id) END],
                              CAST(json_extract(f.doc, '$.relationships.mother[*]') AS JSON[])[2:])))
          ELSE json_extract(f.doc, '$.relationships') END
    )) AS masked
  FROM fixed f
)
SELECT s.seq, coalesce(CAST(n.masked AS VARCHAR), s.doc) AS doc FROM s LEFT JOIN nested n USING (seq)
