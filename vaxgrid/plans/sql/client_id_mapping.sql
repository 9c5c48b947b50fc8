WITH {client_id_mapping}
SELECT original_id, generated_id FROM mapping
