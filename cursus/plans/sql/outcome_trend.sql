WITH observations AS (
    SELECT f.label AS series, year AS period, outcome.*
    FROM outcome JOIN programme USING (programme_id) JOIN study_field f USING (field_id)
)
SELECT series AS field, period AS year, avg_employment_rate, avg_median_salary, n_observations,
       delta_rate, delta_salary
FROM ${employment_trend}
ORDER BY field, year
