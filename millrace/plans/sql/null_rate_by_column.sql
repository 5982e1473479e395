WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT c.family, CAST(i AS INTEGER) AS col_pos, r.expected[i] AS col_name, count(*) AS records,
  count(*) FILTER (WHERE c.fields[i] IS NULL) AS nulls, count(*) FILTER (WHERE c.fields[i] IS NULL) / count(*) AS null_rate
FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS i FROM conf) c JOIN reg r USING (family) GROUP BY c.family, i, r.expected[i]
