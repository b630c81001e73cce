WITH compared AS (
    SELECT code, label, year, row_id, old.programme_id IS NULL AS is_new,
           old.access_rate::DOUBLE AS old_access_rate, w.access_rate::DOUBLE AS new_access_rate,
           concat_ws(',',
               if(w.access_rate IS DISTINCT FROM old.access_rate, 'access_rate', NULL),
               if(w.admitted IS DISTINCT FROM old.admitted, 'admitted', NULL),
               if(w.applications IS DISTINCT FROM old.applications, 'applications', NULL),
               if(w.capacity IS DISTINCT FROM old.capacity, 'capacity', NULL),
               if(w.pct_honours IS DISTINCT FROM old.pct_honours, 'pct_honours', NULL),
               if(w.pct_scholarship IS DISTINCT FROM old.pct_scholarship, 'pct_scholarship', NULL),
               if(w.pct_women IS DISTINCT FROM old.pct_women, 'pct_women', NULL)) AS differences
    FROM ${admission_winners} w
    LEFT JOIN (FROM admission JOIN programme USING (programme_id)
               JOIN institution USING (institution_id)) old USING (code, label, year)
)
SELECT code, label, year, row_id,
       CASE WHEN is_new THEN 'inserted' WHEN differences = '' THEN 'unchanged'
            ELSE 'updated' END AS change,
       if(change = 'updated', differences, NULL) AS changed_columns, old_access_rate, new_access_rate
FROM compared
