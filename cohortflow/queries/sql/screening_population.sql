SELECT subject_key, is_female, age_in_range, has_visit, initial_population
FROM population
