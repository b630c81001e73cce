SELECT code, name, row_id AS first_row_id, min(published_at) OVER same_code AS first_published_at,
       count(*) OVER same_code AS n_rows
FROM ${kept_admissions} ANTI JOIN institution USING (code)
WINDOW same_code AS (PARTITION BY code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_year, row_id) = 1
