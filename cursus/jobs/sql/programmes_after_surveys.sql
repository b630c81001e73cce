WITH first_rows AS (
    SELECT institution_id, label, level, turn, row_id
    FROM ${kept_surveys} JOIN ${resolved_names} USING (name)
    QUALIFY row_number() OVER (PARTITION BY institution_id, label ORDER BY turn) = 1
)
SELECT programme_id, institution_id, field_id, label, level, false AS is_new FROM programme
UNION ALL
SELECT (SELECT greatest(max(programme_id), 0) FROM programme) + row_number() OVER (ORDER BY turn),
       institution_id, field_id, first_rows.label, level, true
FROM first_rows
ANTI JOIN programme USING (institution_id, label)
JOIN ${classify_discipline} USING (row_id)
LEFT JOIN study_field ON code = field_code
