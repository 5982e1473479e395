SELECT parent_id, count(*) AS slots,
       count(*) FILTER (WHERE comment IS NOT NULL AND test IS NOT NULL AND this_is_not_real IS NOT NULL) AS complete,
       avg(comment) AS mean_comment, avg(test) AS mean_test, avg(this_is_not_real) AS mean_this_is_not_real
FROM prod_ef GROUP BY parent_id
