WITH winners AS (
    SELECT institution_ref, institution_id, label, year, row_id,
           employment_rate, median_salary, pct_full_time, pct_managerial, respondents
    FROM ${kept_surveys} JOIN ${join_nearest_year} USING (row_id) JOIN ${resolved_names} USING (name)
    WHERE reasons IS NULL
    QUALIFY row_number() OVER (PARTITION BY institution_id, label, year ORDER BY turn DESC) = 1
), compared AS (
    SELECT institution_ref, label, year, row_id, old.programme_id IS NULL AS is_new,
           old.employment_rate::DOUBLE AS old_employment_rate,
           w.employment_rate::DOUBLE AS new_employment_rate,
           old.median_salary AS old_median_salary, w.median_salary AS new_median_salary,
           concat_ws(',',
               if(w.employment_rate IS DISTINCT FROM old.employment_rate, 'employment_rate', NULL),
               if(w.median_salary IS DISTINCT FROM old.median_salary, 'median_salary', NULL),
               if(w.pct_full_time IS DISTINCT FROM old.pct_full_time, 'pct_full_time', NULL),
               if(w.pct_managerial IS DISTINCT FROM old.pct_managerial, 'pct_managerial', NULL),
               if(w.respondents IS DISTINCT FROM old.respondents, 'respondents', NULL)) AS differences
    FROM winners w
    LEFT JOIN (FROM outcome JOIN programme USING (programme_id)) old
        USING (institution_id, label, year)
)
SELECT institution_ref, label, year, row_id,
       CASE WHEN is_new THEN 'inserted' WHEN differences = '' THEN 'unchanged'
            ELSE 'updated' END AS change,
       if(change = 'updated', differences, NULL) AS changed_columns,
       old_employment_rate, new_employment_rate, old_median_salary, new_median_salary
FROM compared
