SELECT subject_key, resource_id, by_disposition, by_comfort
FROM assessed
WHERE by_disposition OR by_comfort
