SELECT subject_key,
    count(*) AS pap_count,
    last(resource_id ORDER BY end_at, resource_id) AS last_pap_id,
    max(end_at) AS last_pap_at,
    (last_pap_at + INTERVAL 3 YEAR)::DATE AS due_on
FROM paps
WHERE end_at IS NOT NULL
GROUP BY subject_key
