WITH offers AS (
    SELECT level, step.year,
           EXISTS (FROM admission a WHERE a.programme_id = p.programme_id AND a.year = earlier) AS was,
           EXISTS (FROM admission a WHERE a.programme_id = p.programme_id AND a.year = step.year) AS now
    FROM programme p, (SELECT year, lag(year) OVER (ORDER BY year) AS earlier FROM campaign) step
    WHERE earlier IS NOT NULL
)
SELECT level, year, count(*) FILTER (NOT was) AS n_opened, count(*) FILTER (NOT now) AS n_closed,
       count(*) FILTER (was AND now) AS n_continued
FROM offers
WHERE was OR now
GROUP BY level, year
