SELECT year, level, count(*) AS n_programmes,
       round(sum(access_rate * 100) / (10 * count(access_rate))) / 10 AS avg_access_rate,
       round(sum(pct_women * 100) / (10 * count(pct_women))) / 10 AS avg_pct_women,
       round(sum(pct_scholarship * 100) / (10 * count(pct_scholarship))) / 10 AS avg_pct_scholarship,
       round(sum(pct_honours * 100) / (10 * count(pct_honours))) / 10 AS avg_pct_honours,
       sum(admitted)::BIGINT AS total_admitted
FROM admission JOIN programme USING (programme_id)
GROUP BY year, level
