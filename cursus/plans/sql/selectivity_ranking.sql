SELECT * EXCLUDE (programme_id, code, full_label, position, n_ranked)
FROM ${ranked_admissions}
WHERE year = 2023
ORDER BY position
LIMIT 20
