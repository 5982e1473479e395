WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT e.source_file, coalesce(v.valid_rows, 0) AS valid_rows, coalesce(v.valid_rows, 0) = 0 AS skipped FROM early e LEFT JOIN vcount v USING (source_file) WHERE e.header_check IN ('match', 'renamed')
