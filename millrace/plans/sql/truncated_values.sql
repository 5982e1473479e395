WITH cells AS (
  SELECT 'CD' AS family, x.column_name, x.value, x.lim FROM stg_cd,
    LATERAL (VALUES ('production_code', production_code, 5), ('unit_id', unit_id, 25)) AS x(column_name, value, lim)
  UNION ALL
  SELECT 'AB', x.column_name, x.value, x.lim FROM stg_ab,
    LATERAL (VALUES ('production_code', production_code, 5), ('parent_id', parent_id, 25),
                    ('child_position', child_position, 5), ('operator', operator, 255)) AS x(column_name, value, lim)
  UNION ALL
  SELECT 'EF', x.column_name, x.value, x.lim FROM stg_ef,
    LATERAL (VALUES ('production_code', production_code, 5), ('parent_id', parent_id, 25),
                    ('child_position', child_position, 5), ('comment', comment, 255)) AS x(column_name, value, lim))
SELECT family, column_name, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells WHERE length(value) > lim GROUP BY family, column_name
