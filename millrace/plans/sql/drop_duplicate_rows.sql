WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, record_no FROM kept
