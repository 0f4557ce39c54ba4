SELECT subject_key, resource_id, start_at AS handed_over_at
FROM timed
WHERE resource_type = 'MedicationDispense' AND 'dementia-medication' IN main_sets
    AND lone IS NOT NULL AND year(s.first_day) IN (2018, 2019)
