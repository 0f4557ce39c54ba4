SELECT subject_key, resource_id, start_at AS authored_at, not_given
FROM prescriptions
