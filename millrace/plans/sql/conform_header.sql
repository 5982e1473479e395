WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT c.source_file, c.record_no, CAST(i AS INTEGER) AS col_pos, c.family, r.expected[i] AS col_name, c.fields[i] AS value FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS i FROM conf) c JOIN reg r USING (family)
