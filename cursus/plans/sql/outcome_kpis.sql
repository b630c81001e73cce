SELECT coalesce(COLUMNS(*), 0)
FROM (SELECT count(*) AS n_measures,
             round(sum(employment_rate * 100) / (10 * count(*))) / 10 AS avg_employment_rate,
             round(sum(median_salary) / count(median_salary)) AS avg_median_salary,
             round(sum(pct_managerial * 100) / (10 * count(pct_managerial))) / 10 AS avg_pct_managerial,
             round(sum(pct_full_time * 100) / (10 * count(pct_full_time))) / 10 AS avg_pct_full_time
      FROM outcome
      WHERE respondents >= 20 AND employment_rate IS NOT NULL)
