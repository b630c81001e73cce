SELECT row_id, survey_year, year, survey_year - year AS gap
FROM ${kept_surveys}, campaign
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(survey_year - year), year) = 1
