SELECT subject_key, resource_type, resource_id, occurred.lo AS occurred_at
FROM comfort
