WITH g AS (
  SELECT run_ts, family, reason, count(DISTINCT (source_file, record_no)) AS records, count(DISTINCT source_file) AS files
  FROM quarantine GROUP BY ALL),
r AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev FROM (SELECT DISTINCT run_ts FROM quarantine))
SELECT g.run_ts, g.family, g.reason, g.records, g.files,
  CASE WHEN r.prev IS NOT NULL THEN coalesce(p.records, 0) END AS previous_records
FROM g JOIN r ON g.run_ts = r.run_ts
LEFT JOIN g p ON p.run_ts = r.prev AND p.family IS NOT DISTINCT FROM g.family AND p.reason = g.reason
