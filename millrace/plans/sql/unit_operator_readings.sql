SELECT e.unit_id, e.id AS ef_id, a.id AS ab_id, a.operator, a.column_a_stage_a, e.comment, e.test, e.this_is_not_real
FROM prod_ef e JOIN prod_ab a ON e.unit_id = a.unit_id
