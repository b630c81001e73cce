SELECT * EXCLUDE (year)
FROM ${level_profiles}
WHERE year = 2023
ORDER BY avg_access_rate NULLS LAST, level
