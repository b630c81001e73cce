-- The best reliable fact of each institution name and label; a lower turn is better.
WITH ordered AS (
    SELECT o.*, score, name, i.code, p.label, level, f.label AS field,
           row_number() OVER (ORDER BY score DESC, i.code, p.label, year) AS turn
    FROM outcome o
    JOIN ${score_composite} USING (programme_id, year)
    JOIN programme p USING (programme_id)
    JOIN institution i USING (institution_id)
    JOIN study_field f USING (field_id)
    WHERE respondents >= 30 AND employment_rate IS NOT NULL AND median_salary IS NOT NULL
      AND f.label <> 'Autre'
)
FROM ordered QUALIFY turn = min(turn) OVER (PARTITION BY name, label)
