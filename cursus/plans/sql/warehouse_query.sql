SELECT * EXCLUDE (programme_id, code, full_label, position, n_ranked)
FROM ${ranked_admissions}
WHERE year = 2022 AND field = 'Droit et institutions'
ORDER BY position
LIMIT 50
