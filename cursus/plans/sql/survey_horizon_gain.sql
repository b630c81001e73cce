WITH answers AS (
    FROM ${checked_surveys}, (VALUES ('18 mois'), ('30 mois')) AS horizons(horizon)
    WHERE reasons IS NULL AND contains(situation, horizon)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY horizon, name, label, level, survey_year)
)
SELECT field_code, level, count(*) AS n_pairs,
       avg(late.employment_rate - early.employment_rate) AS employment_gain,
       avg(late.median_salary - early.median_salary) AS salary_gain
FROM answers early
JOIN answers late USING (name, label, level, survey_year)
JOIN ${classify_discipline} c ON c.row_id = early.row_id
WHERE early.horizon = '18 mois' AND late.horizon = '30 mois'
  AND early.respondents >= 30 AND late.respondents >= 30
GROUP BY field_code, level
