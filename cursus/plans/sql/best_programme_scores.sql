SELECT programme_id, name AS institution, p.label, i.code, year, f.label AS field, score
FROM outcome
JOIN ${score_composite} USING (programme_id, year)
JOIN programme p USING (programme_id)
JOIN institution i USING (institution_id)
LEFT JOIN study_field f USING (field_id)
WHERE respondents >= 30 AND employment_rate IS NOT NULL AND median_salary IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY programme_id ORDER BY score DESC, year) = 1
