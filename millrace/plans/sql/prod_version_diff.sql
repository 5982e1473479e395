WITH ranked AS (
  SELECT family, version, row_number() OVER (PARTITION BY family ORDER BY version DESC) AS place
  FROM prod_commits WHERE committed_at IS NOT NULL),
pair AS (SELECT family, min(version) AS old, max(version) AS new FROM ranked WHERE place <= 2 GROUP BY family HAVING count(*) = 2),
x AS (
  SELECT v.*, p.new, count(*) OVER (PARTITION BY v.family, v.id) AS sides,
    count(*) OVER (PARTITION BY v.family, v.id, production_code, unit_id, parent_id, child_position, operator, column_a_stage_a,
      column_b_stage_a, column_c_stage_a, column_d_stage_a, comment, test, this_is_not_real, updated_at) AS alike
  FROM prod_versions v JOIN pair p ON v.family = p.family AND v.version IN (p.old, p.new))
SELECT family, id, version, CASE WHEN sides = 2 THEN 'updated' WHEN version = new THEN 'inserted' ELSE 'deleted' END AS change,
  production_code, unit_id, parent_id, child_position, operator, column_a_stage_a, column_b_stage_a, column_c_stage_a,
  column_d_stage_a, comment, test, this_is_not_real, updated_at
FROM x WHERE alike = 1
