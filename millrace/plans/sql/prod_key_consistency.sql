WITH x AS (
  SELECT 'CD' AS family, id, md5(concat_ws('', production_code, unit_id)) AS expected_id FROM prod_cd
  UNION ALL SELECT 'AB', id, md5(concat_ws('', production_code, unit_id, operator)) FROM prod_ab
  UNION ALL SELECT 'EF', id, md5(concat_ws('', production_code, unit_id)) FROM prod_ef)
SELECT family, id, expected_id, CASE WHEN lower(id) = lower(expected_id) THEN 'case' ELSE 'value' END AS reason
FROM x WHERE id IS DISTINCT FROM expected_id
