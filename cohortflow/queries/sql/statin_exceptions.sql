SELECT subject_key, resource_id, by_not_given, by_allergy, low_ldl AS by_low_ldl
FROM assessed
WHERE by_not_given OR by_allergy OR low_ldl
