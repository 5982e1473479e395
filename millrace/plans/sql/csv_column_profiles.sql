WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT t.source_file, CAST(t.col_pos AS INTEGER) AS col_pos, any_value(o.etag) AS etag, any_value(p.header[t.col_pos]) AS col_name,
  any_value(p.n_data) AS records, any_value(p.n_data) - count(c.v) AS nulls, count(DISTINCT c.v) AS distinct_values,
  any_value(t.inferred_type) AS inferred_type, max(length(c.v)) AS max_length,
  min(CASE WHEN t.inferred_type IN ('integer', 'float') THEN TRY_CAST(c.v AS DOUBLE) END) AS min_value,
  max(CASE WHEN t.inferred_type IN ('integer', 'float') THEN TRY_CAST(c.v AS DOUBLE) END) AS max_value
FROM ctype t JOIN prof0 p USING (source_file) JOIN bucket_objects o ON o.object_key = t.source_file
LEFT JOIN cells c ON c.source_file = t.source_file AND c.col_pos = t.col_pos
GROUP BY t.source_file, t.col_pos
