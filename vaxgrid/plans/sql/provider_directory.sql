WITH {provider_directory}
SELECT username_key, person_id, display_name FROM pd
