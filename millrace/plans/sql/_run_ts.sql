-- The snapshot's run time: the UTC midnight after its newest upload, load or insert.
SELECT CAST(CAST(max(t) AS DATE) + 1 AS TIMESTAMP) AS run_ts FROM (
  SELECT max(last_modified AT TIME ZONE 'UTC') AS t FROM bucket_objects
  UNION ALL SELECT max(processing_ts AT TIME ZONE 'UTC') FROM stg_cd
  UNION ALL SELECT max(processing_ts AT TIME ZONE 'UTC') FROM stg_ab
  UNION ALL SELECT max(processing_ts AT TIME ZONE 'UTC') FROM stg_ef
  UNION ALL SELECT max(updated_at AT TIME ZONE 'UTC') FROM prod_cd
  UNION ALL SELECT max(updated_at AT TIME ZONE 'UTC') FROM prod_ab
  UNION ALL SELECT max(updated_at AT TIME ZONE 'UTC') FROM prod_ef)
