WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, record_no, production_code FROM conf2 WHERE valid_code
