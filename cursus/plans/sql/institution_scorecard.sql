WITH admissions AS (
    SELECT institution_id, count(*) AS n, sum(applications) AS applied, sum(admitted) AS taken,
           sum(access_rate * applications)
               / nullif(sum(applications) FILTER (access_rate IS NOT NULL), 0) AS access_rate
    FROM admission JOIN programme USING (programme_id)
    WHERE year = 2023
    GROUP BY institution_id
), outcomes AS (
    SELECT institution_id, count(*) AS n,
           sum(employment_rate * respondents)
               / sum(respondents) FILTER (employment_rate IS NOT NULL) AS employment_rate,
           sum(median_salary::BIGINT * respondents)
               / sum(respondents) FILTER (median_salary IS NOT NULL) AS median_salary
    FROM outcome JOIN programme USING (programme_id)
    WHERE year = 2023 AND respondents >= 30
    GROUP BY institution_id
)
SELECT institution_id, code, coalesce(admissions.n, 0) AS n_admissions,
       coalesce(applied, 0)::BIGINT AS total_applications, coalesce(taken, 0)::BIGINT AS total_admitted,
       access_rate, coalesce(outcomes.n, 0) AS n_outcomes, employment_rate, median_salary
FROM institution LEFT JOIN admissions USING (institution_id) LEFT JOIN outcomes USING (institution_id)
