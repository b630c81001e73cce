WITH years AS (SELECT year FROM campaign UNION SELECT 2024)
SELECT year, count(*) FILTER (table_name = 'admission') AS n_admissions,
       coalesce(sum(admitted), 0)::BIGINT AS total_admitted,
       count(*) FILTER (table_name = 'outcome') AS n_outcomes,
       coalesce(sum(respondents), 0)::BIGINT AS total_respondents
FROM years LEFT JOIN (WITH campaign AS (FROM years) FROM ${warehouse_after_load}) USING (year)
GROUP BY year
