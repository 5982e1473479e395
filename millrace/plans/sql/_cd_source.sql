cd_s AS (SELECT * FROM (SELECT md5(concat_ws('', production_code, unit_id)) AS id,
         substring(production_code, 1, 5) AS production_code, substring(unit_id, 1, 25) AS unit_id,
         CAST(column_a_stage_a AS DOUBLE) AS a, CAST(column_b_stage_a AS DOUBLE) AS b,
         CAST(column_c_stage_a AS DOUBLE) AS c, CAST(column_d_stage_a AS DOUBLE) AS d,
         min(processing_ts) OVER (PARTITION BY md5(concat_ws('', production_code, unit_id))) AS first_ts,
         row_number() OVER (PARTITION BY md5(concat_ws('', production_code, unit_id))
           ORDER BY processing_ts DESC NULLS LAST, source_file DESC NULLS LAST, stg_table DESC NULLS LAST,
                    production_code DESC NULLS LAST, unit_id DESC NULLS LAST,
                    CAST(column_a_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_b_stage_a AS DOUBLE) DESC NULLS LAST,
                    CAST(column_c_stage_a AS DOUBLE) DESC NULLS LAST, CAST(column_d_stage_a AS DOUBLE) DESC NULLS LAST) AS rn
  FROM stg_cd /*CD_FILTER*/) WHERE rn = 1)
