-- One division of two whole numbers keeps an exact half exact, so round() sees the true value.
WITH yearly AS (
    SELECT f.label AS field, year, sum(admitted)::BIGINT AS total_admitted,
           sum(applications)::BIGINT AS total_applications,
           sum(access_rate * 100)::HUGEINT AS rates, count(access_rate) AS n
    FROM admission JOIN programme USING (programme_id) JOIN study_field f USING (field_id)
    WHERE admitted IS NOT NULL
    GROUP BY ALL
)
SELECT field, year, total_admitted, round(rates / n) / 100 AS avg_access_rate, total_applications,
       total_admitted - lag(total_admitted) OVER w AS delta_admitted,
       round((rates * lag(n) OVER w - lag(rates) OVER w * n) / (n * lag(n) OVER w)) / 100 AS delta_rate
FROM yearly
WINDOW w AS (PARTITION BY field ORDER BY year)
ORDER BY field, year
