SELECT subject_key, resource_id, start_at, end_at, length_days
FROM inpatient
