SELECT stay.subject_key, stay.resource_id,
    count(taken.resource_id) AS observation_count,
    min(taken.start_at) AS first_at,
    max(taken.end_at) AS last_at
FROM inpatient stay
LEFT JOIN timed taken ON taken.resource_type = 'Observation' AND taken.subject_key = stay.subject_key
    AND taken.s.lo >= stay.s.hi AND taken.e.hi <= stay.e.lo
GROUP BY ALL
