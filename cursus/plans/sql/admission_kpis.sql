SELECT count(DISTINCT programme_id) AS n_programmes, count(DISTINCT institution_id) AS n_institutions,
       coalesce(sum(applications), 0)::BIGINT AS total_applications,
       coalesce(sum(admitted), 0)::BIGINT AS total_admitted,
       coalesce(round(sum(access_rate * 100) / (10 * count(access_rate))) / 10, 0) AS avg_access_rate
FROM admission JOIN programme USING (programme_id) JOIN institution USING (institution_id)
WHERE year = 2023
