stg AS (
  SELECT 'CD' AS family, stg_table, source_file, production_code, processing_ts FROM stg_cd
  UNION ALL SELECT 'AB', stg_table, source_file, production_code, processing_ts FROM stg_ab
  UNION ALL SELECT 'EF', stg_table, source_file, production_code, processing_ts FROM stg_ef)
