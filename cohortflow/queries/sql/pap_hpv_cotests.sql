SELECT subject_key, resource_id, start_at
FROM paps
WHERE within_5_years AND cotested
