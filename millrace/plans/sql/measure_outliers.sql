WITH /*CD_LONG*/,
st AS (SELECT production_code, measure, avg(value) AS mu, stddev_pop(value) AS sd FROM cd_long
       WHERE value IS NOT NULL GROUP BY ALL)
SELECT l.id, l.production_code, l.measure, l.value, (l.value - st.mu) / st.sd AS z
FROM cd_long l JOIN st USING (production_code, measure)
WHERE l.value IS NOT NULL AND st.sd > 0 AND abs((l.value - st.mu) / st.sd) > 3
