WITH /*KEY_ROWS*/
SELECT family, id, count(DISTINCT tuple) AS tuples, count(*) AS rows
FROM k GROUP BY family, id HAVING count(DISTINCT tuple) > 1
