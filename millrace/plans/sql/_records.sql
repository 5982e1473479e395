lst AS (
  SELECT object_key, size_bytes, last_modified FROM bucket_objects
  WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')),
ln AS (
  SELECT object_key AS source_file, line_no,
         CASE WHEN suffix(line_text, chr(13)) THEN left(line_text, length(line_text) - 1) ELSE line_text END AS text
  FROM object_lines WHERE object_key IN (SELECT object_key FROM lst)),
lq AS (SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 AS q FROM ln),
lp AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY source_file ORDER BY line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS inside,
         sum(q) OVER (PARTITION BY source_file) % 2 AS open_end
  FROM lq),
lk AS (
  SELECT *, sum(CASE WHEN inside = 0 AND text <> '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS k
  FROM lp),
rec AS (
  SELECT source_file, k AS rec_index, string_agg(text, chr(10) ORDER BY line_no) AS text
  FROM lk WHERE open_end = 0 AND (inside = 1 OR text <> '') GROUP BY source_file, k),
flines AS (SELECT source_file, count(*) AS physical_lines, max(open_end) = 1 AS open_quote FROM lp GROUP BY source_file),
recf AS (
  SELECT source_file, rec_index,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"') AND suffix(f, '"') AND length(f) >= 2
                     THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                     WHEN starts_with(f, '"') THEN regexp_replace(f, '"("?)', '\1', 'g')
                     ELSE f END) AS raw
  FROM rec),
hdr AS (SELECT source_file, raw AS header FROM recf WHERE rec_index = 1),
dat0 AS (SELECT source_file, rec_index - 1 AS record_no, raw, len(raw) AS width FROM recf WHERE rec_index > 1),
cnt AS (SELECT source_file, count(*) AS rows_read, max(width) AS max_width FROM dat0 GROUP BY source_file),
prof0 AS (
  SELECT l.object_key AS source_file, l.size_bytes, h.header, len(h.header) AS header_width,
         coalesce(c.rows_read, 0) AS n_data,
         (l.size_bytes > 0 AND f.physical_lines IS NOT NULL AND NOT f.open_quote AND h.header IS NOT NULL
          AND coalesce(c.max_width, 0) <= len(h.header)) AS readable
  FROM lst l LEFT JOIN flines f ON f.source_file = l.object_key LEFT JOIN hdr h ON h.source_file = l.object_key
  LEFT JOIN cnt c ON c.source_file = l.object_key),
dat AS (
  SELECT d.source_file, d.record_no, d.width, p.header, p.header_width,
         d.raw || list_transform(range(greatest(p.header_width - d.width, 0)), lambda x: NULL::VARCHAR) AS raw
  FROM dat0 d JOIN prof0 p ON p.source_file = d.source_file WHERE p.readable),
cells AS (
  SELECT source_file, record_no, col_pos,
         CASE WHEN raw[col_pos] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE raw[col_pos] END AS v
  FROM (SELECT *, unnest(range(1, header_width + 1)) AS col_pos FROM dat)),
hpos AS (SELECT source_file, unnest(range(1, header_width + 1)) AS col_pos, n_data FROM prof0 WHERE readable),
cstat AS (
  SELECT source_file, col_pos,
         count(*) FILTER (WHERE v IS NULL) AS nulls,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS bad_int,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_float,
         count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN ('True', 'true', 'TRUE', 'False', 'false', 'FALSE')) AS bad_bool,
         arg_min(v, record_no) FILTER (WHERE v IS NOT NULL) AS first_value
  FROM cells GROUP BY source_file, col_pos),
ctype AS (
  SELECT h.source_file, h.col_pos, s.first_value,
         CASE WHEN h.n_data = 0 THEN 'text'
              WHEN coalesce(s.nulls, 0) = 0 AND coalesce(s.bad_int, 0) = 0 THEN 'integer'
              WHEN coalesce(s.bad_float, 0) = 0 THEN 'float'
              WHEN coalesce(s.nulls, 0) = 0 AND coalesce(s.bad_bool, 0) = 0 THEN 'boolean'
              ELSE 'text' END AS inferred_type
  FROM hpos h LEFT JOIN cstat s ON s.source_file = h.source_file AND s.col_pos = h.col_pos),
reg AS (SELECT family, list(col_name ORDER BY col_pos) AS expected FROM (SELECT DISTINCT family, col_pos, col_name FROM schema_registry) GROUP BY family),
prof AS (
  SELECT p.*, list_position(p.header, 'Production Code') AS code_pos0,
         (SELECT list(inferred_type ORDER BY col_pos) FROM ctype t WHERE t.source_file = p.source_file) AS types,
         (SELECT first_value FROM ctype t WHERE t.source_file = p.source_file
            AND t.col_pos = list_position(p.header, 'Production Code')) AS first_code
  FROM prof0 p),
prof2 AS (
  SELECT p.*, CASE WHEN p.readable AND coalesce(p.code_pos0, 0) > 0 THEN p.code_pos0 END AS code_pos,
         substring(p.first_code, 1, 2) AS prefix, r.family, r.expected, len(r.expected) AS expected_width
  FROM prof p LEFT JOIN reg r ON r.family = substring(p.first_code, 1, 2)),
decide AS (
  SELECT *,
         CASE WHEN code_pos IS NULL THEN NULL WHEN first_code IS NULL THEN 'empty_code_column'
              WHEN family IS NULL THEN 'unknown_family' ELSE 'ok' END AS family_outcome,
         CASE WHEN code_pos IS NOT NULL AND first_code IS NOT NULL AND family IS NOT NULL THEN
              CASE WHEN header = expected THEN 'match' WHEN header_width = expected_width THEN 'renamed' ELSE 'mismatch' END
         END AS header_check
  FROM prof2),
early AS (
  SELECT *, CASE WHEN NOT readable THEN 'read_error' WHEN code_pos IS NULL THEN 'missing_code_column'
                 WHEN family_outcome <> 'ok' THEN family_outcome WHEN header_check = 'mismatch' THEN 'header_mismatch' END AS early_status
  FROM decide),
conf AS (
  SELECT d.source_file, d.record_no, e.family, d.raw,
         list_transform(range(1, e.header_width + 1), lambda i:
           CASE WHEN d.raw[i] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN NULL ELSE d.raw[i] END) AS fields,
         e.types
  FROM dat d JOIN early e ON e.source_file = d.source_file WHERE e.header_check IN ('match', 'renamed')),
conf2 AS (
  SELECT *, fields[1] AS production_code,
         coalesce(regexp_full_match(fields[1], '[A-Z]{2}\p{Nd}{3}'), false) AS valid_code,
         list_transform(range(1, len(fields) + 1), lambda i:
           CASE WHEN fields[i] IS NULL THEN NULL
                WHEN types[i] = 'integer' THEN CAST(TRY_CAST(fields[i] AS BIGINT) AS VARCHAR)
                WHEN types[i] = 'float' THEN
                  CASE WHEN CAST(fields[i] AS DOUBLE) = floor(CAST(fields[i] AS DOUBLE)) AND abs(CAST(fields[i] AS DOUBLE)) < 9e18
                       THEN CAST(CAST(floor(CAST(fields[i] AS DOUBLE)) AS BIGINT) AS VARCHAR)
                       ELSE CAST(CAST(fields[i] AS DOUBLE) AS VARCHAR) END
                WHEN types[i] = 'boolean' THEN CASE WHEN fields[i] IN ('True', 'true', 'TRUE') THEN 'True' ELSE 'False' END
                ELSE fields[i] END) AS canon
  FROM conf),
kept AS (
  SELECT source_file, family, canon, min(record_no) AS record_no, arg_min(production_code, record_no) AS production_code,
         list_contains(list_transform(canon, lambda x: x IS NULL), true) AS incomplete
  FROM conf2 WHERE valid_code GROUP BY source_file, family, canon),
cleaned AS (SELECT * FROM kept WHERE NOT incomplete),
routes AS (
  SELECT source_file, 'stg_' || arg_min(production_code, record_no) AS stg_table, count(*) AS rows,
         count(DISTINCT production_code) AS distinct_codes
  FROM cleaned GROUP BY source_file),
vcount AS (SELECT source_file, count(*) FILTER (WHERE valid_code) AS valid_rows FROM conf2 GROUP BY source_file),
report AS (
  SELECT e.source_file,
         CASE WHEN e.early_status IS NOT NULL THEN e.early_status
              WHEN coalesce(v.valid_rows, 0) = 0 THEN 'no_valid_rows'
              WHEN r.stg_table IS NULL THEN 'empty_after_cleaning' ELSE 'loaded' END AS status,
         e.family, CASE WHEN e.header_check IN ('match', 'renamed') THEN e.header_check END AS header_action,
         CASE WHEN e.readable THEN e.n_data END AS rows_read, coalesce(v.valid_rows, 0) AS rows_valid,
         r.rows, r.distinct_codes, r.stg_table
  FROM early e LEFT JOIN vcount v ON v.source_file = e.source_file LEFT JOIN routes r ON r.source_file = e.source_file),
staged AS (
  SELECT c.family, r.stg_table, c.source_file, c.canon[1] AS production_code,
         CASE WHEN c.family = 'CD' THEN c.canon[2] END AS unit_id,
         CASE WHEN c.family IN ('AB', 'EF') THEN c.canon[2] END AS parent_id,
         CASE WHEN c.family IN ('AB', 'EF') THEN c.canon[3] END AS child_position,
         CASE WHEN c.family = 'AB' THEN c.canon[4] END AS operator,
         CASE WHEN c.family = 'EF' THEN c.canon[4] END AS comment,
         CAST(CASE c.family WHEN 'CD' THEN c.canon[3] ELSE c.canon[5] END AS DOUBLE) AS column_a_stage_a,
         CAST(CASE c.family WHEN 'CD' THEN c.canon[4] ELSE c.canon[6] END AS DOUBLE) AS column_b_stage_a,
         CAST(CASE c.family WHEN 'CD' THEN c.canon[5] WHEN 'EF' THEN c.canon[7] END AS DOUBLE) AS column_c_stage_a,
         CAST(CASE c.family WHEN 'CD' THEN c.canon[6] END AS DOUBLE) AS column_d_stage_a,
         (SELECT run_ts FROM run) AT TIME ZONE 'UTC' AS processing_ts, c.record_no
  FROM cleaned c JOIN routes r ON r.source_file = c.source_file)
