WITH subjects AS (
    SELECT lower(track) AS subject FROM ${kept_admissions}
    UNION ALL
    SELECT lower(discipline) FROM ${kept_surveys}
)
SELECT subject, admission_field, survey_field, count(*) AS n_rows
FROM ${subject_fields}
WHERE admission_field <> survey_field
GROUP BY ALL
