WITH observations AS (
    SELECT [field_code, level] AS series, survey_year AS period,
           respondents, employment_rate, median_salary
    FROM ${kept_surveys} JOIN ${classify_discipline} USING (row_id)
    WHERE reasons IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY name, label, level, survey_year)
)
SELECT series[1] AS field_code, series[2] AS level, period AS survey_year, * EXCLUDE (series, period)
FROM ${employment_trend}
