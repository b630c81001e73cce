-- The best programmes, at most three of a field, with their position.
SELECT row_number() OVER (ORDER BY turn) AS position,
       left(name, 55) AS institution, left(name, 40) || ' — ' || left(label, 40) AS programme,
       field, level, employment_rate::DOUBLE AS employment_rate, median_salary,
       pct_managerial::DOUBLE AS pct_managerial, pct_full_time::DOUBLE AS pct_full_time,
       respondents, score
FROM (FROM ${best_scores} QUALIFY row_number() OVER (PARTITION BY field ORDER BY turn) <= 3)
QUALIFY position <= 15
