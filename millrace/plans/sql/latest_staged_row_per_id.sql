WITH ids AS (
  SELECT 'CD' AS family, md5(concat_ws('', production_code, unit_id)) AS id, source_file, processing_ts FROM stg_cd
  UNION ALL SELECT 'AB', md5(concat_ws('', production_code, parent_id, child_position, operator)), source_file, processing_ts FROM stg_ab
  UNION ALL SELECT 'EF', md5(concat_ws('', production_code, parent_id, child_position)), source_file, processing_ts FROM stg_ef),
loads AS (SELECT family, id, source_file, processing_ts, count(*) AS rows FROM ids GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY family, id ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST) AS rn,
                  count(*) OVER (PARTITION BY family, id) AS loads FROM loads)
SELECT family, id, source_file, processing_ts, rows, loads FROM ranked WHERE rn = 1
