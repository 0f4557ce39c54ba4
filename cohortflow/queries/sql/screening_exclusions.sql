SELECT subject_key, absent_cervix_count, hysterectomy_count, has_hospice, excluded
FROM exclusions
