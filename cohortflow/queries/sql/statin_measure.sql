SELECT subject_key, resource_id, start_at, end_at,
    by_disposition OR by_comfort AS denominator_exclusion,
    by_not_given OR by_allergy OR low_ldl AS denominator_exception,
    numerator
FROM assessed
