WITH cd_s AS (SELECT * FROM (SELECT md5(concat_ws('', production_code, unit_id)) AS id,
         CAST(column_a_stage_a AS DOUBLE) AS a, CAST(column_b_stage_a AS DOUBLE) AS b,
         CAST(column_c_stage_a AS DOUBLE) AS c, CAST(column_d_stage_a AS DOUBLE) AS d,
         row_number() OVER (PARTITION BY md5(concat_ws('', production_code, unit_id))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, unit_id DESC NULLS LAST,
                    CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST,
                    CAST(column_c_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_d_stage_a AS DOUBLE) DESC NULLS LAST) AS rn
  FROM stg_cd) WHERE rn = 1),
ab_s AS (SELECT * FROM (SELECT md5(concat_ws('', production_code, parent_id, child_position, operator)) AS id,
         CAST(column_a_stage_a AS DOUBLE) AS a,
         row_number() OVER (PARTITION BY md5(concat_ws('', production_code, parent_id, child_position, operator))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, parent_id DESC NULLS LAST, child_position DESC NULLS LAST,
                    operator DESC NULLS LAST, CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST,
                    TRY_CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST, column_b_stage_a DESC NULLS LAST) AS rn
  FROM stg_ab) WHERE rn = 1),
/*EF_SOURCE*/,
m AS (
  SELECT 'CD' AS family, t.id IS NOT NULL AS tp, s.id IS NOT NULL AS sp,
         (t.column_a_stage_a IS DISTINCT FROM s.a OR t.column_b_stage_a IS DISTINCT FROM s.b OR
          t.column_c_stage_a IS DISTINCT FROM s.c OR t.column_d_stage_a IS DISTINCT FROM s.d) AS ch
  FROM prod_cd t FULL OUTER JOIN cd_s s ON t.id = s.id
  UNION ALL
  SELECT 'AB', t.id IS NOT NULL, s.id IS NOT NULL, t.column_a_stage_a IS DISTINCT FROM s.a
  FROM prod_ab t FULL OUTER JOIN ab_s s ON t.id = s.id
  UNION ALL
  SELECT 'EF', t.id IS NOT NULL, s.id IS NOT NULL,
         (t.comment IS DISTINCT FROM s.comment OR t.test IS DISTINCT FROM s.test OR
          t.this_is_not_real IS DISTINCT FROM s.this_is_not_real)
  FROM prod_ef t FULL OUTER JOIN s ON t.id = s.id)
SELECT family, count(*) FILTER (WHERE sp AND NOT tp) AS inserted, count(*) FILTER (WHERE sp AND tp) AS matched,
       count(*) FILTER (WHERE sp AND tp AND ch) AS updated, count(*) FILTER (WHERE tp AND NOT (sp AND ch)) AS unchanged,
       count(*) AS total
FROM m GROUP BY family
