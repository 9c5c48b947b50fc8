WITH bad AS (
  SELECT location_id, external_uid AS old_uid, replace(external_uid, '/', '7') AS new_uid
  FROM location WHERE contains(external_uid, '/')
)
SELECT b.location_id, b.old_uid, b.new_uid,
       EXISTS (SELECT 1 FROM location o WHERE o.external_uid = b.new_uid AND o.location_id <> b.location_id)
       OR EXISTS (SELECT 1 FROM bad c WHERE c.new_uid = b.new_uid AND c.location_id <> b.location_id) AS collides
FROM bad b
