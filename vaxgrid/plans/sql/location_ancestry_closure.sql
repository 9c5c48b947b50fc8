WITH RECURSIVE walk(location_id, ancestor_id, depth, path) AS (
  SELECT l.location_id, l.parent_location, 1, [l.location_id, l.parent_location]
  FROM location l JOIN location p ON p.location_id = l.parent_location WHERE l.parent_location <> l.location_id
  UNION ALL
  SELECT w.location_id, p.parent_location, w.depth + 1, list_append(w.path, p.parent_location)
  FROM walk w JOIN location p ON p.location_id = w.ancestor_id JOIN location pp ON pp.location_id = p.parent_location
  WHERE NOT list_contains(w.path, p.parent_location)
)
SELECT location_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
