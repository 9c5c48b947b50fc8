SELECT uuid, name, unnest(tag_ids) AS location_tag_id FROM location
