WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT h.header, h.files, (SELECT min(family) FROM reg WHERE expected = h.header) AS exact_family,
  coalesce((SELECT list_sort(list(family)) FROM reg WHERE len(expected) = len(h.header)), []::VARCHAR[]) AS same_width_families
FROM (SELECT header, count(*) AS files FROM prof0 WHERE readable GROUP BY header) h
