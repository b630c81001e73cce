SELECT programme_id, year, lag(year) OVER w AS previous_year,
       (applications - lag(applications) OVER w)::BIGINT AS delta_applications,
       (admitted - lag(admitted) OVER w)::BIGINT AS delta_admitted,
       (access_rate - lag(access_rate) OVER w)::DOUBLE AS delta_rate
FROM admission
WINDOW w AS (PARTITION BY programme_id ORDER BY year)
