SELECT subject_key, by_discharge, by_order, by_procedure, has_hospice
FROM exclusions
