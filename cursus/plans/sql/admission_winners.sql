-- The last valid row of each fact.
SELECT * EXCLUDE (reasons)
FROM ${checked_admissions}
WHERE reasons IS NULL AND year IN (SELECT year FROM campaign)
QUALIFY row_id = max(row_id) OVER (PARTITION BY code, label, year)
