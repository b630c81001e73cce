WITH numbers AS (
    SELECT row_id, map(list(measure), list(value)) AS m FROM ${admission_cells} GROUP BY row_id
)
SELECT row_id, file_year, coalesce(try_cast(trunc(m['row_year']) AS INT), file_year) AS row_year,
       code, name, city, department, region, academy, track, label,
       m['capacity'] AS capacity, m['applications'] AS applications, m['admitted'] AS admitted,
       m['access_rate'] AS access_rate, m['pct_honours'] AS pct_honours,
       m['pct_scholarship'] AS pct_scholarship, m['pct_women'] AS pct_women
FROM ${kept_admissions} JOIN numbers USING (row_id)
