SELECT operator, count(*) AS slots, count(DISTINCT parent_id) AS parents, count(DISTINCT production_code) AS codes,
       avg(column_a_stage_a) AS mean_a
FROM prod_ab GROUP BY operator
