WITH keyed AS (
    SELECT code, left(coalesce(label, 'Non renseigne'), 255) AS label, file_year AS year, row_id
    FROM ${kept_admissions}
), first_rows AS (
    SELECT institution_id, label, year, row_id
    FROM keyed JOIN ${institutions_after_admissions} USING (code)
    WHERE year IN (SELECT year FROM campaign)
    QUALIFY row_number() OVER (PARTITION BY code, label ORDER BY year, row_id) = 1
)
SELECT *, false AS is_new FROM programme
UNION ALL BY NAME
SELECT (SELECT greatest(max(programme_id), 0) FROM programme)
           + row_number() OVER (ORDER BY year, row_id) AS programme_id,
       institution_id, field_id, first_rows.label, level, true AS is_new
FROM first_rows
ANTI JOIN programme USING (institution_id, label)
JOIN ${classify_programme} USING (row_id)
LEFT JOIN study_field ON code = field_code
