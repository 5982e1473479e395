WITH per_load AS (
  SELECT 'CD' AS family, source_file, processing_ts,
         list_sort(list_distinct(list(to_json(struct_pack(stg_table, production_code, unit_id, column_a_stage_a, column_b_stage_a, column_c_stage_a, column_d_stage_a))))) AS rowset,
         count(*) AS n
  FROM stg_cd GROUP BY ALL
  UNION ALL
  SELECT 'AB', source_file, processing_ts,
         list_sort(list_distinct(list(to_json(struct_pack(stg_table, production_code, parent_id, child_position, operator, column_a_stage_a, column_b_stage_a))))), count(*)
  FROM stg_ab GROUP BY ALL
  UNION ALL
  SELECT 'EF', source_file, processing_ts,
         list_sort(list_distinct(list(to_json(struct_pack(stg_table, production_code, parent_id, child_position, comment, column_a_stage_a, column_b_stage_a, column_c_stage_a))))), count(*)
  FROM stg_ef GROUP BY ALL)
SELECT family, source_file, count(*) AS loads, min(processing_ts) AS first_load, max(processing_ts) AS last_load,
       sum(n) AS rows, count(DISTINCT rowset) = 1 AS same_rows
FROM per_load GROUP BY family, source_file HAVING count(*) > 1
