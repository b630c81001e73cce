SELECT * EXCLUDE (position)
FROM ${score_leaders}
ORDER BY position
