WITH report AS ({facility_activity_report_body}
), units AS (
  SELECT location_id, replace(external_uid, '/', '7') AS org_unit, count(*) OVER (PARTITION BY replace(external_uid, '/', '7')) AS n
  FROM location WHERE external_uid <> ''
), flags AS (
  UNPIVOT (SELECT location_id, encounter_date, COLUMNS('^(lt_12|btwn_12|from_outside|weighed|no_gain|.*_dose_)') FROM report)
  ON COLUMNS(* EXCLUDE (location_id, encounter_date)) INTO NAME indicator VALUE flag
)
SELECT org_unit, strftime(encounter_date, '%Y%m') AS period, indicator, count(*) AS value
FROM flags JOIN units USING (location_id) WHERE flag = 1 AND n = 1 GROUP BY 1, 2, 3
