SELECT 'institution' AS table_name, 'all' AS slice, count(*) AS n_rows, 0::BIGINT AS headcount
FROM institution
UNION ALL
SELECT 'programme', 'all', count(*), 0 FROM programme
UNION ALL
SELECT 'admission', year::VARCHAR, count(programme_id), coalesce(sum(admitted), 0)::BIGINT
FROM (SELECT DISTINCT year FROM campaign) LEFT JOIN admission USING (year) GROUP BY year
UNION ALL
SELECT 'outcome', year::VARCHAR, count(programme_id), coalesce(sum(respondents), 0)::BIGINT
FROM (SELECT DISTINCT year FROM campaign) LEFT JOIN outcome USING (year) GROUP BY year
