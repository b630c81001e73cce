SELECT year, count(*) AS n_programmes, count(DISTINCT code) AS n_institutions,
       coalesce(sum(applications), 0)::BIGINT AS total_applications,
       coalesce(sum(admitted), 0)::BIGINT AS total_admitted,
       coalesce(round(sum(access_rate * 100) / (10 * count(access_rate))) / 10, 0) AS avg_access_rate
FROM ${admission_winners}
GROUP BY year
