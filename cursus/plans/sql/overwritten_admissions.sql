WITH valid AS (
    SELECT *, row_id < max(row_id) OVER (PARTITION BY code, label, year) AS is_lost
    FROM ${checked_admissions}
    WHERE reasons IS NULL AND year IN (SELECT year FROM campaign)
)
SELECT code, label, year, count(*) AS n_rows,
       count(DISTINCT (capacity, applications, admitted,
                       access_rate, pct_honours, pct_scholarship, pct_women)) AS n_versions,
       max(row_id) AS kept_row_id,
       coalesce(sum(applications) FILTER (is_lost), 0)::BIGINT AS lost_applications,
       coalesce(sum(admitted) FILTER (is_lost), 0)::BIGINT AS lost_admitted
FROM valid
GROUP BY code, label, year
HAVING count(*) > 1
