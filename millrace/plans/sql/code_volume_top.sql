WITH /*STAGING_UNION*/,
c AS (SELECT production_code, count(*) AS rows FROM stg GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank FROM c)
SELECT production_code, rows, rows / (SELECT sum(rows) FROM c) AS share, rank FROM r WHERE rank <= 10
