SELECT institution_id, label, year, row_id, COLUMNS('employment_rate|^pct_')::DOUBLE,
       median_salary, respondents
FROM ${kept_surveys} JOIN ${join_nearest_year} USING (row_id) JOIN ${join_name_contains} USING (name)
WHERE reasons IS NULL AND institution_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY institution_id, label, year ORDER BY turn DESC) = 1
