SELECT subject_key, resource_id, observation_id, ed_id,
    IF(isfinite(arrival.lo), arrival.lo, NULL) AS start_at,
    end_at,
    IF(arrival.first_day = arrival.last_day, date_diff('day', arrival.first_day, e.last_day), NULL)::INT
        AS length_days
FROM inpatient
JOIN extended USING (subject_key, resource_id)
