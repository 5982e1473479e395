SELECT 'CD' AS family, stg_table, source_file, production_code, unit_id, NULL AS parent_id, NULL AS child_position,
       NULL AS operator, NULL AS comment, column_a_stage_a, column_b_stage_a, column_c_stage_a, column_d_stage_a, processing_ts
FROM stg_cd WHERE stg_table = 'stg_EF001'
UNION ALL
SELECT 'AB', stg_table, source_file, production_code, NULL, parent_id, child_position, operator, NULL,
       column_a_stage_a, column_b_stage_a, NULL, NULL, processing_ts
FROM stg_ab WHERE stg_table = 'stg_EF001'
UNION ALL
SELECT 'EF', stg_table, source_file, production_code, NULL, parent_id, child_position, NULL, comment,
       column_a_stage_a, column_b_stage_a, column_c_stage_a, NULL, processing_ts
FROM stg_ef WHERE stg_table = 'stg_EF001'
