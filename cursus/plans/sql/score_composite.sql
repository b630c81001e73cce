SELECT programme_id, year,
       round(0.4 * coalesce(employment_rate, 0)
             + 0.3 * least(coalesce(median_salary, 0) * 0.04, 100)
             + 0.3 * coalesce(pct_managerial, 0), 1)::DOUBLE AS score
FROM outcome
