WITH /*CD_SOURCE*/,
ab_s AS (SELECT * FROM (SELECT md5(concat_ws('', production_code, parent_id, child_position, operator)) AS id,
         CAST(column_a_stage_a AS DOUBLE) AS a,
         row_number() OVER (PARTITION BY md5(concat_ws('', production_code, parent_id, child_position, operator))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, parent_id DESC NULLS LAST, child_position DESC NULLS LAST,
                    operator DESC NULLS LAST, CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST,
                    TRY_CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST, column_b_stage_a DESC NULLS LAST) AS rn
  FROM stg_ab) WHERE rn = 1),
/*EF_SOURCE*/,
cells AS (
  SELECT 'CD' AS family, s.id, t.id IS NOT NULL AS tp, x.column_name, x.old_value, x.new_value
  FROM cd_s s LEFT JOIN prod_cd t ON t.id = s.id,
  LATERAL (VALUES ('column_a_stage_a', t.column_a_stage_a, s.a), ('column_b_stage_a', t.column_b_stage_a, s.b),
                  ('column_c_stage_a', t.column_c_stage_a, s.c), ('column_d_stage_a', t.column_d_stage_a, s.d))
          AS x(column_name, old_value, new_value)
  UNION ALL
  SELECT 'AB', s.id, t.id IS NOT NULL, 'column_a_stage_a', t.column_a_stage_a, s.a
  FROM ab_s s LEFT JOIN prod_ab t ON t.id = s.id
  UNION ALL
  SELECT 'EF', s.id, t.id IS NOT NULL, x.column_name, x.old_value, x.new_value
  FROM s LEFT JOIN prod_ef t ON t.id = s.id,
  LATERAL (VALUES ('comment', t.comment, s.comment), ('test', t.test, s.test),
                  ('this_is_not_real', t.this_is_not_real, s.this_is_not_real)) AS x(column_name, old_value, new_value))
SELECT family, id, column_name, CASE WHEN tp THEN 'update' ELSE 'insert' END AS change,
       CAST(old_value AS DOUBLE) AS old_value, CAST(new_value AS DOUBLE) AS new_value
FROM cells WHERE old_value IS DISTINCT FROM new_value
