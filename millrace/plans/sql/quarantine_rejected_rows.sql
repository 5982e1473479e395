WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT d.source_file, d.record_no,
  CASE WHEN r.status <> 'loaded' THEN r.status WHEN NOT c.valid_code THEN 'invalid_code'
       WHEN k.record_no IS NULL THEN 'duplicate' WHEN k.incomplete THEN 'incomplete' END AS reason, d.raw AS fields
FROM dat d JOIN report r USING (source_file)
LEFT JOIN conf2 c ON c.source_file = d.source_file AND c.record_no = d.record_no
LEFT JOIN kept k ON k.source_file = d.source_file AND k.record_no = d.record_no
WHERE r.status <> 'loaded' OR NOT c.valid_code OR k.record_no IS NULL OR k.incomplete
