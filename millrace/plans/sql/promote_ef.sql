WITH run AS (/*RUN_TS*/),
/*EF_SOURCE*/,
t AS (SELECT *, true AS tp FROM prod_ef)
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN tp THEN t.production_code ELSE s.production_code END AS production_code,
       CASE WHEN tp THEN t.parent_id ELSE s.parent_id END AS parent_id,
       CASE WHEN tp THEN t.child_position ELSE s.child_position END AS child_position,
       CASE WHEN tp THEN t.unit_id ELSE s.unit_id END AS unit_id,
       CASE WHEN s.id IS NOT NULL THEN s.comment ELSE t.comment END AS comment,
       CASE WHEN s.id IS NOT NULL THEN s.test ELSE t.test END AS test,
       CASE WHEN s.id IS NOT NULL THEN s.this_is_not_real ELSE t.this_is_not_real END AS this_is_not_real,
       CASE WHEN tp THEN t.updated_at ELSE (SELECT run_ts FROM run) AT TIME ZONE 'UTC' END AS updated_at
FROM t FULL OUTER JOIN s ON t.id = s.id
