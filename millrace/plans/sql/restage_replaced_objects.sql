WITH run AS (/*RUN_TS*/),
/*RECORDS*/,
old AS (
  SELECT 'CD' AS family, stg_table, source_file, production_code, unit_id, NULL AS parent_id, NULL AS child_position, NULL AS operator, NULL AS comment,
         CAST(column_a_stage_a AS DOUBLE) AS column_a_stage_a, CAST(column_b_stage_a AS DOUBLE) AS column_b_stage_a,
         CAST(column_c_stage_a AS DOUBLE) AS column_c_stage_a, CAST(column_d_stage_a AS DOUBLE) AS column_d_stage_a, processing_ts FROM stg_cd
  UNION ALL
  SELECT 'AB', stg_table, source_file, production_code, NULL, parent_id, child_position, operator, NULL,
         CAST(column_a_stage_a AS DOUBLE), CAST(column_b_stage_a AS DOUBLE), NULL, NULL, processing_ts FROM stg_ab
  UNION ALL
  SELECT 'EF', stg_table, source_file, production_code, NULL, parent_id, child_position, NULL, comment,
         CAST(column_a_stage_a AS DOUBLE), CAST(column_b_stage_a AS DOUBLE), CAST(column_c_stage_a AS DOUBLE), NULL, processing_ts FROM stg_ef),
replaced AS (
  SELECT o.object_key AS source_file
  FROM bucket_objects o JOIN (SELECT source_file, max(processing_ts) AS ts FROM old GROUP BY source_file) s ON s.source_file = o.object_key
  JOIN report r ON r.source_file = o.object_key WHERE o.last_modified > s.ts AND r.status = 'loaded')
SELECT * FROM old WHERE source_file NOT IN (SELECT source_file FROM replaced)
UNION ALL
SELECT family, stg_table, source_file, production_code, unit_id, parent_id, child_position, operator, comment, column_a_stage_a, column_b_stage_a,
       column_c_stage_a, column_d_stage_a, processing_ts FROM staged WHERE source_file IN (SELECT source_file FROM replaced)
