WITH RECURSIVE edges AS (
  SELECT person_id AS src, r.person_a AS dst
  FROM (SELECT person_id, unnest(relationships) AS r FROM person)
  WHERE r.voided = 0 AND r.person_a IN (SELECT person_id FROM person) AND r.person_a <> person_id
), und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
walk(node, reach) AS (
  SELECT src, dst FROM und
  UNION
  SELECT w.node, u.dst FROM walk w JOIN und u ON u.src = w.reach
), comp AS (SELECT node, least(node, min(reach)) AS family_id FROM walk GROUP BY node)
SELECT node AS person_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM comp
