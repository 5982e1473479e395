WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT raw[1] AS code, count(*) AS est_count FROM dat GROUP BY raw[1] ORDER BY est_count DESC, code ASC NULLS LAST LIMIT 10
