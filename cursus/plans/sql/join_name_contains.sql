WITH names AS (SELECT name, count(*) AS n_rows FROM ${kept_surveys} GROUP BY name)
SELECT names.name, n_rows, min(institution_id) AS institution_id,
       arg_min(code, institution_id) AS code
FROM names LEFT JOIN institution i ON contains(lower(i.name), lower(left(names.name, 25)))
GROUP BY ALL
