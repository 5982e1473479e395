WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, record_no, header, raw AS fields, CAST(width AS INTEGER) AS width FROM dat
