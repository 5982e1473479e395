WITH d AS (
  SELECT object_key, last_modified,
         TRY_CAST(regexp_extract(object_key, '^raw/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS folder_date
  FROM bucket_objects)
SELECT object_key, folder_date, last_modified,
       (epoch_us(last_modified) - epoch_us(CAST(folder_date AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3.6e9 AS delay_hours
FROM d WHERE folder_date IS NOT NULL
  AND (epoch_us(last_modified) - epoch_us(CAST(folder_date AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3.6e9 > 72
