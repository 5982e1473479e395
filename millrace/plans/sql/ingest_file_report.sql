WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT r.source_file, r.status, r.family, r.header_action, r.rows_read, r.rows_valid,
  CASE WHEN r.status = 'loaded' THEN r.rows ELSE 0 END AS rows_loaded,
  CASE WHEN r.status = 'loaded' THEN r.distinct_codes ELSE 0 END AS distinct_codes,
  CASE WHEN r.status = 'loaded' THEN r.stg_table END AS stg_table,
  CASE r.status
    WHEN 'read_error' THEN CASE WHEN e.size_bytes = 0 THEN 'zero bytes'
         WHEN (SELECT count(*) FROM flines f WHERE f.source_file = r.source_file) = 0 THEN 'no lines'
         WHEN (SELECT bool_or(open_quote) FROM flines f WHERE f.source_file = r.source_file) THEN 'unclosed quote'
         WHEN e.header IS NULL THEN 'no header' ELSE 'a data record has more fields than the header' END
    WHEN 'missing_code_column' THEN 'no code column among ' || e.header_width || ' fields'
    WHEN 'empty_code_column' THEN 'no code in ' || r.rows_read || ' records'
    WHEN 'unknown_family' THEN 'no family for first code ' || e.first_code
    WHEN 'header_mismatch' THEN e.header_width || ' fields, family ' || r.family || ' has ' || e.expected_width
    WHEN 'no_valid_rows' THEN 'no well-formed code in ' || r.rows_read || ' records'
    WHEN 'empty_after_cleaning' THEN 'each of ' || r.rows_valid || ' valid records misses a value'
    ELSE r.rows || ' of ' || r.rows_read || ' records staged' END AS message
FROM report r JOIN early e USING (source_file)
