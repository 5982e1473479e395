WITH /*STAGING_UNION*/
SELECT stg_table, CAST(processing_ts AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS rows,
       count(DISTINCT source_file) AS files, count(DISTINCT (source_file, processing_ts)) AS loads
FROM stg GROUP BY ALL
