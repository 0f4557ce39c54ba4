SELECT subject_key, resource_id,
    CASE
        WHEN performed_date_time IS NOT NULL THEN 'date_time'
        WHEN performed_period IS NOT NULL THEN 'period'
        WHEN performed_age IS NOT NULL THEN 'age'
        WHEN performed_range IS NOT NULL THEN 'range'
        WHEN performed_string IS NOT NULL THEN 'string'
        ELSE 'none'
    END AS form,
    has_interval, start_at, end_at
FROM timed
WHERE resource_type = 'Procedure'
