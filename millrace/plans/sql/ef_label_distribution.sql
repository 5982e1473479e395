SELECT production_code, comment, count(*) AS rows,
       CASE comment WHEN 'Comment' THEN 'comment' WHEN 'test' THEN 'test' WHEN 'This is not Real' THEN 'this_is_not_real' END AS pivot_label
FROM stg_ef GROUP BY ALL
