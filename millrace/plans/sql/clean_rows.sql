WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, record_no, (SELECT run_ts FROM run) AT TIME ZONE 'UTC' AS processing_ts FROM cleaned
