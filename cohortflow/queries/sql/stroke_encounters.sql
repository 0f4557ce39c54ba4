SELECT subject_key, resource_id, condition_id, length_days, ischemic, hemorrhagic, adult,
    adult AND ischemic AS in_denominator
FROM strokes
