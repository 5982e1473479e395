WITH run AS (/*RUN_TS*/),
/*RECORDS*/
SELECT source_file, first_code, prefix, family, family_outcome AS outcome FROM early WHERE code_pos IS NOT NULL
