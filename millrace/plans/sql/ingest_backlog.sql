WITH run AS (/*RUN_TS*/),
/*STAGING_UNION*/
SELECT object_key, size_bytes, last_modified,
       (epoch_us((SELECT run_ts FROM run) AT TIME ZONE 'UTC') - epoch_us(last_modified)) / 3.6e9 AS age_hours
FROM bucket_objects
WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')
  AND object_key NOT IN (SELECT source_file FROM stg WHERE source_file IS NOT NULL)
