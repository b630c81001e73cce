-- Means and changes over the rows of "observations", per series and period.
WITH sums AS (
    SELECT series, period, count(*) AS n_observations,
           sum(employment_rate * 100)::HUGEINT AS rates, count(employment_rate) AS n,
           sum(median_salary) AS salaries, count(median_salary) AS m
    FROM observations
    WHERE respondents >= 5
    GROUP BY series, period
)
SELECT series, period, n_observations,
       round(rates / (10 * n)) / 10 AS avg_employment_rate, round(salaries / m) AS avg_median_salary,
       round((rates * lag(n) OVER w - lag(rates) OVER w * n) / (10 * n * lag(n) OVER w)) / 10
           AS delta_rate,
       round((salaries * lag(m) OVER w - lag(salaries) OVER w * m) / (m * lag(m) OVER w))
           AS delta_salary
FROM sums
WINDOW w AS (PARTITION BY series ORDER BY period)
