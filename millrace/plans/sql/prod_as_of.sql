WITH /*CD_SOURCE*/,
t AS (SELECT *, true AS tp FROM prod_cd)
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN tp THEN t.production_code ELSE s.production_code END AS production_code,
       CASE WHEN tp THEN t.unit_id ELSE s.unit_id END AS unit_id,
       CASE WHEN s.id IS NOT NULL THEN s.a ELSE t.column_a_stage_a END AS column_a_stage_a,
       CASE WHEN s.id IS NOT NULL THEN s.b ELSE t.column_b_stage_a END AS column_b_stage_a,
       CASE WHEN s.id IS NOT NULL THEN s.c ELSE t.column_c_stage_a END AS column_c_stage_a,
       CASE WHEN s.id IS NOT NULL THEN s.d ELSE t.column_d_stage_a END AS column_d_stage_a,
       CASE WHEN tp THEN t.updated_at ELSE s.first_ts END AS updated_at
FROM t FULL OUTER JOIN cd_s s ON t.id = s.id
