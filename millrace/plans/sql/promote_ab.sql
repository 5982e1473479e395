WITH run AS (/*RUN_TS*/),
p AS (
  SELECT md5(concat_ws('', production_code, parent_id, child_position, operator)) AS id,
         substring(production_code, 1, 5) AS production_code, substring(parent_id, 1, 25) AS parent_id,
         substring(child_position, 1, 5) AS child_position, concat_ws('', parent_id, child_position) AS unit_id,
         substring(operator, 1, 255) AS operator, CAST(column_a_stage_a AS DOUBLE) AS a,
         row_number() OVER (PARTITION BY md5(concat_ws('', production_code, parent_id, child_position, operator))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, parent_id DESC NULLS LAST, child_position DESC NULLS LAST,
                    operator DESC NULLS LAST, CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST,
                    TRY_CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST, column_b_stage_a DESC NULLS LAST) AS rn
  FROM stg_ab),
s AS (SELECT * FROM p WHERE rn = 1),
t AS (SELECT *, true AS tp FROM prod_ab)
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN tp THEN t.production_code ELSE s.production_code END AS production_code,
       CASE WHEN tp THEN t.parent_id ELSE s.parent_id END AS parent_id,
       CASE WHEN tp THEN t.child_position ELSE s.child_position END AS child_position,
       CASE WHEN tp THEN t.unit_id ELSE s.unit_id END AS unit_id,
       CASE WHEN tp THEN t.operator ELSE s.operator END AS operator,
       CASE WHEN s.id IS NOT NULL THEN s.a ELSE t.column_a_stage_a END AS column_a_stage_a,
       CASE WHEN tp THEN t.updated_at ELSE (SELECT run_ts FROM run) AT TIME ZONE 'UTC' END AS updated_at
FROM t FULL OUTER JOIN s ON t.id = s.id
