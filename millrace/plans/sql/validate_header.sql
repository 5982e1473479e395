WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, family, header_check AS header_action, CAST(header_width AS INTEGER) AS found_width, CAST(expected_width AS INTEGER) AS expected_width FROM early WHERE family_outcome = 'ok'
