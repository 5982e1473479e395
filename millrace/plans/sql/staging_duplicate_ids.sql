WITH /*KEY_ROWS*/
SELECT family, id, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT (source_file, processing_ts)) AS loads, count(DISTINCT promoted) > 1 AS conflicting
FROM k GROUP BY family, id HAVING count(*) > 1
