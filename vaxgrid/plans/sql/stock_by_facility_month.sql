WITH {provider_directory}
, s AS (SELECT DISTINCT ON (_id, _rev) * FROM stock),
fac AS (
  SELECT person_id, min(loc) AS facility_id FROM (
    SELECT person_id, unnest(location_ids) AS loc FROM team_member WHERE voided = 0) GROUP BY 1
)
SELECT fac.facility_id,
  CAST(date_trunc('month', make_timestamp((s.date_created // 1000) * 1000000) + INTERVAL 2 HOUR) AS DATE) AS month,
  CASE s.vaccine_type_id WHEN '1' THEN 'BCG' WHEN '2' THEN 'OPV' WHEN '3' THEN 'Penta' WHEN '4' THEN 'PCV'
       WHEN '5' THEN 'Rota' WHEN '6' THEN 'M/MR' ELSE 'other' END AS vaccine,
  lower(s.transaction_type) AS kind, sum(s.value) AS quantity, count(*) AS movements
FROM s JOIN pd ON lower(s.providerid) = pd.username_key AND pd.username_key <> 'biddemo'
LEFT JOIN fac ON fac.person_id = pd.person_id
GROUP BY ALL
