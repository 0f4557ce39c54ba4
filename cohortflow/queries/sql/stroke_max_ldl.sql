SELECT subject_key, resource_id, ldl_count, max_ldl, low_ldl
FROM assessed
