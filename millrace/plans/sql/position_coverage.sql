WITH a AS (SELECT DISTINCT parent_id, child_position FROM prod_ab WHERE child_position IS NOT NULL),
e AS (SELECT DISTINCT parent_id, child_position FROM prod_ef WHERE child_position IS NOT NULL),
parents AS (SELECT parent_id FROM prod_ab UNION SELECT parent_id FROM prod_ef)
SELECT p.parent_id,
  (SELECT count(*) FROM a WHERE a.parent_id IS NOT DISTINCT FROM p.parent_id) AS ab_positions,
  (SELECT count(*) FROM e WHERE e.parent_id IS NOT DISTINCT FROM p.parent_id) AS ef_positions,
  (SELECT count(*) FROM a WHERE a.parent_id IS NOT DISTINCT FROM p.parent_id AND NOT EXISTS
      (SELECT 1 FROM e WHERE e.parent_id IS NOT DISTINCT FROM a.parent_id AND e.child_position = a.child_position)) AS untested,
  (SELECT count(*) FROM e WHERE e.parent_id IS NOT DISTINCT FROM p.parent_id AND NOT EXISTS
      (SELECT 1 FROM a WHERE a.parent_id IS NOT DISTINCT FROM e.parent_id AND a.child_position = e.child_position)) AS unassembled
FROM parents p
