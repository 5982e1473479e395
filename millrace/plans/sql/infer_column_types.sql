WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT t.source_file, CAST(t.col_pos AS INTEGER) AS col_pos, p.header[t.col_pos] AS col_name, t.inferred_type FROM ctype t JOIN prof0 p USING (source_file)
