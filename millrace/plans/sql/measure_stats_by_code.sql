WITH /*CD_LONG*/
SELECT production_code, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM cd_long GROUP BY production_code, measure
