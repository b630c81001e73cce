-- Kept admission rows under their fact's key, with stored measures and the reasons against them.
WITH checks AS (
    SELECT row_id, map(list(measure), list(stored)) AS m,
           string_agg(measure, ',' ORDER BY measure) FILTER (fails) AS reasons
    FROM ${admission_cells}
    WHERE measure <> 'row_year'
    GROUP BY row_id
)
SELECT row_id, code, left(coalesce(label, 'Non renseigne'), 255) AS label, file_year AS year, reasons,
       m['capacity']::INT AS capacity, m['applications']::INT AS applications,
       m['admitted']::INT AS admitted, m['access_rate'] AS access_rate,
       m['pct_honours'] AS pct_honours, m['pct_scholarship'] AS pct_scholarship,
       m['pct_women'] AS pct_women
FROM ${kept_admissions} JOIN checks USING (row_id)
