SELECT subject_key, resource_id, start_at
FROM paps
WHERE cotested
