WITH /*STAGING_UNION*/
SELECT family, source_file, processing_ts, min(stg_table) AS stg_table,
       list_sort(list_distinct(list(production_code))) AS codes,
       bool_or(substring(production_code, 1, 2) <> family) AS other_family
FROM stg GROUP BY family, source_file, processing_ts HAVING count(DISTINCT production_code) > 1
