WITH l AS (
  SELECT location_id, parent_location, tag_ids,
         CASE WHEN lower(substr(name, 1, 3)) = 'so ' THEN substr(name, 4) ELSE name END AS sname
  FROM location
), d AS (
  SELECT a.location_id, a.sname AS facility_name,
         CASE WHEN list_contains(a.tag_ids, 5) THEN p.parent_location
              WHEN list_contains(a.tag_ids, 4) THEN a.parent_location END AS district_id
  FROM l a LEFT JOIN l p ON p.location_id = a.parent_location
)
SELECT d.location_id, d.facility_name, d.district_id, dd.sname AS district_name,
       dd.parent_location AS province_id, pv.sname AS province_name
FROM d LEFT JOIN l dd ON dd.location_id = d.district_id LEFT JOIN l pv ON pv.location_id = dd.parent_location
