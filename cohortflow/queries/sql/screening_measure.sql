SELECT subject_key,
    initial_population,
    initial_population AS denominator,
    excluded AS denominator_exclusion,
    pap_3y_count + cotest_count > 0 AS numerator,
    tests.*,
    absent_cervix_count,
    hysterectomy_count,
    CASE gender WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS sex,
    origins.*,
    payers.*
FROM patients patient
JOIN population USING (subject_key)
JOIN exclusions USING (subject_key),
LATERAL (
    SELECT count(*) AS pap_count,
        count(*) FILTER (within_3_years) AS pap_3y_count,
        count(*) FILTER (within_5_years) AS pap_5y_count,
        count(*) FILTER (within_5_years AND cotested) AS cotest_count
    FROM paps
    WHERE paps.subject_key = patient.subject_key
) tests,
LATERAL (
    SELECT
        coalesce(string_agg(DISTINCT code, ',' ORDER BY code) FILTER (kind = 'race'), '')
            AS race_codes,
        coalesce(string_agg(DISTINCT code, ',' ORDER BY code) FILTER (kind = 'ethnicity'), '')
            AS ethnicity_codes
    FROM categories
    WHERE categories.subject_key = patient.subject_key
) origins,
LATERAL (
    SELECT count(DISTINCT (payer_type, cover_period)) AS payer_count
    FROM coverages
    JOIN coded USING (subject_key, resource_id)
    WHERE coverages.subject_key = patient.subject_key
        AND resource_type = 'Coverage' AND 'payer' IN main_sets
) payers
