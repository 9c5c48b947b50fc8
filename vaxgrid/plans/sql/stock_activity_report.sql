WITH {provider_directory}
, tm AS (
  SELECT person_id, unnest(CASE WHEN len(location_ids) = 0 THEN [NULL::BIGINT] ELSE location_ids END) AS loc
  FROM team_member WHERE voided = 0
)
SELECT DISTINCT
  make_timestamp((s.date_created // 1000) * 1000000) + INTERVAL 2 HOUR AS date,
  CASE s.vaccine_type_id WHEN '1' THEN 'BCG' WHEN '2' THEN 'OPV' WHEN '3' THEN 'Penta' WHEN '4' THEN 'PCV'
       WHEN '5' THEN 'Rota' WHEN '6' THEN 'M/MR' ELSE 'other' END AS vaccine_type,
  s.transaction_type, s.value, pd.person_id AS provider_id, pd.display_name AS provider_name,
  CASE WHEN starts_with(l.name, 'so ') OR starts_with(l.name, 'we ') THEN substr(l.name, 4) ELSE l.name END AS location,
  s.to_from
FROM stock s
JOIN pd ON lower(s.providerid) = pd.username_key AND pd.username_key <> 'biddemo'
LEFT JOIN tm ON tm.person_id = pd.person_id
LEFT JOIN location l ON l.location_id = tm.loc
