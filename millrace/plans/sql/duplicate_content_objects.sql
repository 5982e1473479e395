SELECT etag, count(*) AS objects, max(size_bytes) AS size_bytes, list_sort(list(object_key)) AS keys
FROM bucket_objects WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')
GROUP BY etag HAVING count(*) > 1
