WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT status, family, count(*) AS files, coalesce(sum(rows_read), 0) AS rows_read, sum(rows_valid) AS rows_valid,
  sum(CASE WHEN status = 'loaded' THEN rows ELSE 0 END) AS rows_loaded FROM report GROUP BY status, family
