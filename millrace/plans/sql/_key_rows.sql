k AS (
  SELECT 'CD' AS family, md5(concat_ws('', production_code, unit_id)) AS id,
         to_json([production_code, unit_id]) AS tuple, source_file, processing_ts,
         to_json(struct_pack(l := NULL::VARCHAR, a := CAST(column_a_stage_a AS DOUBLE), b := CAST(column_b_stage_a AS DOUBLE),
                             c := CAST(column_c_stage_a AS DOUBLE), d := CAST(column_d_stage_a AS DOUBLE))) AS promoted
  FROM stg_cd
  UNION ALL
  SELECT 'AB', md5(concat_ws('', production_code, parent_id, child_position, operator)),
         to_json([production_code, parent_id, child_position, operator]), source_file, processing_ts,
         to_json(struct_pack(l := NULL::VARCHAR, a := CAST(column_a_stage_a AS DOUBLE), b := NULL::DOUBLE, c := NULL::DOUBLE, d := NULL::DOUBLE))
  FROM stg_ab
  UNION ALL
  SELECT 'EF', md5(concat_ws('', production_code, parent_id, child_position)),
         to_json([production_code, parent_id, child_position]), source_file, processing_ts,
         to_json(struct_pack(l := comment, a := CAST(column_a_stage_a AS DOUBLE), b := CAST(column_b_stage_a AS DOUBLE),
                             c := CAST(column_c_stage_a AS DOUBLE), d := NULL::DOUBLE))
  FROM stg_ef)
