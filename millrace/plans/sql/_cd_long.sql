cd_long AS (
  SELECT id, production_code, x.measure, x.value FROM prod_cd,
    LATERAL (VALUES ('column_a_stage_a', column_a_stage_a), ('column_b_stage_a', column_b_stage_a),
                    ('column_c_stage_a', column_c_stage_a), ('column_d_stage_a', column_d_stage_a)) AS x(measure, value))
