SELECT md5(concat_ws('', production_code, unit_id)) AS id,
       substring(production_code, 1, 5) AS production_code, substring(unit_id, 1, 25) AS unit_id,
       CAST(column_a_stage_a AS DOUBLE) AS column_a_stage_a, CAST(column_b_stage_a AS DOUBLE) AS column_b_stage_a,
       CAST(column_c_stage_a AS DOUBLE) AS column_c_stage_a, CAST(column_d_stage_a AS DOUBLE) AS column_d_stage_a,
       processing_ts, source_file
FROM stg_cd
