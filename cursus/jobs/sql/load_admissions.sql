WITH candidates AS (
    FROM ${admission_winners}
    UNION ALL BY NAME
    SELECT code, label, admission.* EXCLUDE (programme_id)
    FROM admission JOIN programme USING (programme_id) JOIN institution USING (institution_id)
)
SELECT code, label, year, capacity, applications, admitted, COLUMNS('access_rate|^pct_')::DOUBLE
FROM candidates
QUALIFY row_number() OVER (PARTITION BY code, label, year ORDER BY row_id NULLS LAST) = 1
