WITH cd AS (
  SELECT *, row_number() OVER (PARTITION BY md5(concat_ws('', production_code, unit_id))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, unit_id DESC NULLS LAST,
                    CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST,
                    CAST(column_c_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_d_stage_a AS DOUBLE) DESC NULLS LAST) AS rn FROM stg_cd),
ab AS (
  SELECT *, row_number() OVER (PARTITION BY md5(concat_ws('', production_code, parent_id, child_position, operator))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, parent_id DESC NULLS LAST, child_position DESC NULLS LAST, operator DESC NULLS LAST,
                    CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST, TRY_CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST,
                    column_b_stage_a DESC NULLS LAST) AS rn FROM stg_ab),
ef AS (
  SELECT *, rank() OVER (PARTITION BY md5(concat_ws('', production_code, parent_id, child_position))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, substring(parent_id, 1, 25) DESC NULLS LAST,
                    substring(child_position, 1, 5) DESC NULLS LAST, substring(production_code, 1, 5) DESC NULLS LAST,
                    concat_ws('', parent_id, child_position) DESC NULLS LAST) AS rn FROM stg_ef)
SELECT 'CD' AS family, stg_table, source_file, production_code, unit_id, NULL AS parent_id, NULL AS child_position, NULL AS operator, NULL AS comment,
       CAST(column_a_stage_a AS DOUBLE) AS column_a_stage_a, CAST(column_b_stage_a AS DOUBLE) AS column_b_stage_a,
       CAST(column_c_stage_a AS DOUBLE) AS column_c_stage_a, CAST(column_d_stage_a AS DOUBLE) AS column_d_stage_a, processing_ts FROM cd WHERE rn = 1
UNION ALL
SELECT 'AB', stg_table, source_file, production_code, NULL, parent_id, child_position, operator, NULL,
       CAST(column_a_stage_a AS DOUBLE), CAST(column_b_stage_a AS DOUBLE), NULL, NULL, processing_ts FROM ab WHERE rn = 1
UNION ALL
SELECT 'EF', stg_table, source_file, production_code, NULL, parent_id, child_position, NULL, comment,
       CAST(column_a_stage_a AS DOUBLE), CAST(column_b_stage_a AS DOUBLE), CAST(column_c_stage_a AS DOUBLE), NULL, processing_ts FROM ef WHERE rn = 1
