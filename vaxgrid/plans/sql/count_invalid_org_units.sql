SELECT count(*) FILTER (WHERE contains(external_uid, '/')) AS invalid_count FROM location
