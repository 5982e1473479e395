SELECT md5(concat_ws('', production_code, parent_id, child_position)) AS id,
       substring(production_code, 1, 5) AS production_code, substring(parent_id, 1, 25) AS parent_id,
       substring(child_position, 1, 5) AS child_position, concat_ws('', parent_id, child_position) AS unit_id,
       substring(comment, 1, 255) AS comment, CAST(column_a_stage_a AS DOUBLE) AS column_a_stage_a,
       CAST(column_b_stage_a AS DOUBLE) AS column_b_stage_a, CAST(column_c_stage_a AS DOUBLE) AS column_c_stage_a,
       processing_ts, source_file
FROM stg_ef
