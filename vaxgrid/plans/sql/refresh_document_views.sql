-- One row per view: its row count, and the store rows that are not JSON objects.
SELECT 'event' AS view_name, (SELECT count(*) FROM ({view_event_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'client' AS view_name, (SELECT count(*) FROM ({view_client_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'birth_event' AS view_name, (SELECT count(*) FROM ({view_birth_event_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'birth_event_obs' AS view_name, (SELECT count(*) FROM ({view_birth_event_obs_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'vaccination' AS view_name, (SELECT count(*) FROM ({view_vaccination_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'vaccination_obs' AS view_name, (SELECT count(*) FROM ({view_vaccination_obs_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'growth_monitoring' AS view_name, (SELECT count(*) FROM ({view_growth_monitoring_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'growth_monitoring_obs' AS view_name, (SELECT count(*) FROM ({view_growth_monitoring_obs_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'recurring_service' AS view_name, (SELECT count(*) FROM ({view_recurring_service_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'recurring_service_obs' AS view_name, (SELECT count(*) FROM ({view_recurring_service_obs_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'death_event' AS view_name, (SELECT count(*) FROM ({view_death_event_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'death_event_obs' AS view_name, (SELECT count(*) FROM ({view_death_event_obs_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'aefi_event' AS view_name, (SELECT count(*) FROM ({view_aefi_event_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
UNION ALL
SELECT 'aefi_event_obs' AS view_name, (SELECT count(*) FROM ({view_aefi_event_obs_body})) AS row_count, (SELECT count(*) FROM doc_store WHERE NOT CASE WHEN coalesce(json_valid(doc), false) AND NOT regexp_matches(doc, ',\s*[}\]]') THEN json_type(doc) = 'OBJECT' ELSE false END) AS rejected_count
