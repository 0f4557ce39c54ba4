SELECT subject_key, resource_id, start_at, end_at, within_3_years, within_5_years
FROM paps
