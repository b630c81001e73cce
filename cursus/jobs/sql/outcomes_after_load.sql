WITH winners AS (
    SELECT programme_id, year, employment_rate, pct_managerial, pct_full_time, median_salary, respondents
    FROM ${kept_surveys}
    JOIN ${join_nearest_year} USING (row_id)
    JOIN ${resolved_names} USING (name)
    JOIN ${programmes_after_surveys} USING (institution_id, label)
    WHERE reasons IS NULL
    QUALIFY row_number() OVER (PARTITION BY programme_id, year ORDER BY turn DESC) = 1
)
FROM outcome ANTI JOIN winners USING (programme_id, year)
UNION ALL BY NAME
SELECT winners.*, pct_permanent FROM winners LEFT JOIN outcome USING (programme_id, year)
