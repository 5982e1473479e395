SELECT object_key, size_bytes, last_modified FROM bucket_objects
WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')
