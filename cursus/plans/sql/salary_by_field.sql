SELECT f.label AS field, sector, count(*) AS n_programmes,
       round(sum(median_salary) / count(*)) AS avg_median_salary,
       round(sum(employment_rate * 100) / (10 * count(employment_rate))) / 10 AS avg_employment_rate,
       round(sum(pct_managerial * 100) / (10 * count(pct_managerial))) / 10 AS avg_pct_managerial,
       round(sum(pct_full_time * 100) / (10 * count(pct_full_time))) / 10 AS avg_pct_full_time
FROM outcome JOIN programme USING (programme_id) JOIN study_field f USING (field_id)
WHERE respondents >= 30 AND median_salary IS NOT NULL
GROUP BY f.label, sector
ORDER BY avg_median_salary DESC, field, sector NULLS LAST
