p AS (
  SELECT md5(concat_ws('', production_code, parent_id, child_position)) AS id,
         substring(production_code, 1, 5) AS production_code, substring(parent_id, 1, 25) AS parent_id,
         substring(child_position, 1, 5) AS child_position, concat_ws('', parent_id, child_position) AS unit_id,
         substring(comment, 1, 255) AS comment,
         (CAST(column_a_stage_a AS DOUBLE) + CAST(column_b_stage_a AS DOUBLE) + CAST(column_c_stage_a AS DOUBLE)) / 3.0 AS r,
         processing_ts, source_file
  FROM stg_ef),
g AS (
  SELECT id, production_code, parent_id, child_position, unit_id, source_file, processing_ts,
         avg(r) FILTER (WHERE comment = 'Comment') AS comment,
         avg(r) FILTER (WHERE comment = 'test') AS test,
         avg(r) FILTER (WHERE comment = 'This is not Real') AS this_is_not_real
  FROM p GROUP BY id, production_code, parent_id, child_position, unit_id, source_file, processing_ts),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_ts DESC NULLS LAST,
      source_file DESC NULLS LAST, parent_id DESC NULLS LAST, child_position DESC NULLS LAST,
      production_code DESC NULLS LAST, unit_id DESC NULLS LAST) AS rn FROM g) WHERE rn = 1)
