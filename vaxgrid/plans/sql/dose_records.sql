WITH {dose_records}
SELECT * FROM dr
