WITH weighed AS (
    SELECT f.label AS field, year, median_salary, respondents,
           sum(respondents) OVER (PARTITION BY f.label, year ORDER BY median_salary) AS so_far,
           sum(respondents) OVER (PARTITION BY f.label, year) AS total
    FROM outcome JOIN programme USING (programme_id) JOIN study_field f USING (field_id)
    WHERE respondents >= 30 AND median_salary IS NOT NULL
)
SELECT field, year, count(*) AS n_facts, sum(respondents)::BIGINT AS total_respondents,
       min(median_salary) FILTER (4 * so_far >= total) AS q1,
       min(median_salary) FILTER (2 * so_far >= total) AS median,
       min(median_salary) FILTER (4 * so_far >= 3 * total) AS q3
FROM weighed
GROUP BY field, year
