-- The stream's final result equals the batch result.
SELECT * FROM ({child_name_messages_body})
