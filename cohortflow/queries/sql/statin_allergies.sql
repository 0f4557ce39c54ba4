SELECT subject_key, resource_id, confirmed, has_interval AS has_onset, start_at AS onset_start
FROM intolerances
