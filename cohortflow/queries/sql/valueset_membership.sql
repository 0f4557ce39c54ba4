SELECT DISTINCT subject_key, source_table, resource_type, resource_id, url AS valueset_url
FROM codings
WHERE role = 'main' AND url IS NOT NULL
