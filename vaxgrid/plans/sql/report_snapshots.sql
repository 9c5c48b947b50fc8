-- The copies stored under the run date hold exactly the two reports' rows.
SELECT 'facility_visit_report' AS report, DATE '2021-01-15' AS snapshot_date,
       (SELECT count(*) FROM ({facility_visit_report_body})) AS rows
UNION ALL
SELECT 'birth_registration_report', DATE '2021-01-15', (SELECT count(*) FROM ({birth_registration_report_body}))
