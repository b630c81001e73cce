WITH winners AS (
    SELECT programme_id, w.* EXCLUDE (row_id, code, label)
    FROM ${admission_winners} w
    JOIN ${institutions_after_admissions} USING (code)
    JOIN ${programmes_after_admissions} USING (institution_id, label)
)
FROM winners UNION ALL BY NAME FROM admission ANTI JOIN winners USING (programme_id, year)
