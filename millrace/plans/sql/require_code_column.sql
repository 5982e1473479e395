WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, code_pos IS NOT NULL AS has_code_column, CAST(code_pos AS INTEGER) AS code_pos FROM early WHERE readable
