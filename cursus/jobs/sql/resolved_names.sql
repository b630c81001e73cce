-- A name resolves to the earliest institution that matches it once all have been created.
SELECT s.name, i.name AS institution_name, institution_id, code, institution_ref, is_created
FROM (SELECT DISTINCT name FROM ${kept_surveys}) s
JOIN ${institutions_after_surveys} i ON contains(lower(i.name), lower(left(s.name, 25)))
QUALIFY institution_id = min(institution_id) OVER (PARTITION BY s.name)
