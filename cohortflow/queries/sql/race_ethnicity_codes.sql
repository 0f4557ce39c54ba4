SELECT subject_key, kind, code_system, version, code, display
FROM categories
