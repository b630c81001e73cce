WITH verdicts AS (
    SELECT 'admissions_' || file_year AS source,
           CASE WHEN c.row_id IS NULL THEN 'filtered'
                WHEN file_year NOT IN (SELECT year FROM campaign) THEN 'bad_year'
                WHEN reasons IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS verdict
    FROM admission_feed f LEFT JOIN ${checked_admissions} c ON c.row_id = f.row_id
    UNION ALL
    SELECT 'survey_' || degree,
           CASE WHEN NOT contains(coalesce(f.situation, ''), '18 mois') THEN 'filtered'
                WHEN c.row_id IS NULL THEN 'bad_year'
                WHEN reasons IS NOT NULL THEN 'rejected' ELSE 'accepted' END
    FROM survey_feed f LEFT JOIN ${checked_surveys} c ON c.row_id = f.row_id
)
SELECT source, count(*) AS n_read,
       count(*) FILTER (verdict = 'filtered') AS n_filtered,
       count(*) FILTER (verdict = 'bad_year') AS n_bad_year,
       count(*) FILTER (verdict = 'rejected') AS n_rejected,
       count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM verdicts
GROUP BY source
