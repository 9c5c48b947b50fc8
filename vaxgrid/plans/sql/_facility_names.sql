-- Shared CTE: location names with 'so ' / 'we ' removed, and the document reports' facility dimension.
fl AS (
  SELECT location_id, parent_location, uuid, tag_ids,
         CASE WHEN starts_with(name, 'so ') OR starts_with(name, 'we ') THEN substr(name, 4) ELSE name END AS sname
  FROM location
), fdim AS (
  SELECT a.location_id, a.sname AS facility_name, dd.sname AS district_name, pv.sname AS province_name
  FROM fl a LEFT JOIN fl p ON p.location_id = a.parent_location
  LEFT JOIN fl dd ON dd.location_id = CASE WHEN list_contains(a.tag_ids, 4) THEN a.parent_location
                                           WHEN list_contains(a.tag_ids, 5) THEN p.parent_location
                                           ELSE a.parent_location END
  LEFT JOIN fl pv ON pv.location_id = dd.parent_location
)
