WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, stg_table, rows, distinct_codes FROM routes
