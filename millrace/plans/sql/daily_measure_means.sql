SELECT production_code, CAST(processing_ts AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS rows,
       avg(CAST(column_a_stage_a AS DOUBLE)) AS mean_a, avg(CAST(column_b_stage_a AS DOUBLE)) AS mean_b,
       avg(CAST(column_c_stage_a AS DOUBLE)) AS mean_c, avg(CAST(column_d_stage_a AS DOUBLE)) AS mean_d
FROM stg_cd GROUP BY ALL
