SELECT object_key,
       CASE WHEN strpos(object_key, '/') > 0
            THEN left(object_key, length(object_key) - length(split_part(object_key, '/', -1)) - 1)
            ELSE '' END AS folder,
       coalesce(regexp_full_match(split_part(object_key, '/', -1),
                '(' || (SELECT string_agg(DISTINCT family, '|') FROM schema_registry) || ')[0-9]{3}\.csv'), false) AS valid
FROM bucket_objects
