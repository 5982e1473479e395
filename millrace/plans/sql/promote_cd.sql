WITH run AS (/*RUN_TS*/),
p AS (
  SELECT md5(concat_ws('', production_code, unit_id)) AS id,
         substring(production_code, 1, 5) AS production_code, substring(unit_id, 1, 25) AS unit_id,
         CAST(column_a_stage_a AS DOUBLE) AS a, CAST(column_b_stage_a AS DOUBLE) AS b,
         CAST(column_c_stage_a AS DOUBLE) AS c, CAST(column_d_stage_a AS DOUBLE) AS d,
         row_number() OVER (PARTITION BY md5(concat_ws('', production_code, unit_id))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, unit_id DESC NULLS LAST,
                    CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST,
                    CAST(column_c_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_d_stage_a AS DOUBLE) DESC NULLS LAST) AS rn
  FROM stg_cd),
s AS (SELECT * FROM p WHERE rn = 1),
t AS (SELECT *, true AS tp FROM prod_cd)
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN tp THEN t.production_code ELSE s.production_code END AS production_code,
       CASE WHEN tp THEN t.unit_id ELSE s.unit_id END AS unit_id,
       CASE WHEN s.id IS NOT NULL THEN s.a ELSE t.column_a_stage_a END AS column_a_stage_a,
       CASE WHEN s.id IS NOT NULL THEN s.b ELSE t.column_b_stage_a END AS column_b_stage_a,
       CASE WHEN s.id IS NOT NULL THEN s.c ELSE t.column_c_stage_a END AS column_c_stage_a,
       CASE WHEN s.id IS NOT NULL THEN s.d ELSE t.column_d_stage_a END AS column_d_stage_a,
       CASE WHEN tp THEN t.updated_at ELSE (SELECT run_ts FROM run) AT TIME ZONE 'UTC' END AS updated_at
FROM t FULL OUTER JOIN s ON t.id = s.id
