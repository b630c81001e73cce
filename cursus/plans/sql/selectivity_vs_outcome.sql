WITH rates AS (
    SELECT institution_id, field_id, year, sum(access_rate * 100) / (100 * count(*)) AS x
    FROM admission JOIN programme USING (programme_id)
    WHERE access_rate IS NOT NULL
    GROUP BY ALL
), salaries AS (
    SELECT institution_id, field_id, year, sum(median_salary) / count(*) AS y
    FROM outcome JOIN programme USING (programme_id)
    WHERE median_salary IS NOT NULL AND respondents >= 30
    GROUP BY ALL
)
SELECT code AS field_code, count(*) AS n_pairs, avg(x) AS avg_access_rate, avg(y) AS avg_median_salary,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM rates JOIN salaries USING (institution_id, field_id, year) JOIN study_field USING (field_id)
GROUP BY code
