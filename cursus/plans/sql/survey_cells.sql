-- One row per numeric cell of the survey feed.
WITH cells AS (
    SELECT row_id, measure, raw,
           replace(replace(trim(raw, ${white_space}), ',', '.'), ' ', '') AS plain
    FROM survey_feed UNPIVOT INCLUDE NULLS (raw FOR measure IN (
        survey_year, respondents, employment_rate, pct_managerial, pct_full_time, median_salary))
)
FROM ${read_cells}
