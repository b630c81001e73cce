WITH subjects AS (SELECT row_id, lower(discipline) AS subject FROM ${kept_surveys})
SELECT row_id, survey_field AS field_code FROM ${subject_fields}
