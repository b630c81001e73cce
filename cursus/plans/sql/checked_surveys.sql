-- Survey rows of any horizon with a usable year, with stored measures and the reasons against them.
WITH checks AS (
    SELECT row_id, map(list(measure), list(value)) AS as_read, map(list(measure), list(stored)) AS m,
           try_cast(trunc(max(value) FILTER (measure = 'survey_year')) AS INT) AS year_read,
           string_agg(measure, ',' ORDER BY measure)
               FILTER (fails AND measure <> 'survey_year') AS reasons
    FROM ${survey_cells}
    GROUP BY row_id
)
SELECT row_id, situation, code, discipline, year_read AS survey_year, reasons, as_read,
       if(degree = 'master', 'Master', 'Licence Pro') AS level,
       (degree <> 'master', row_id) AS turn,
       left(coalesce(nullif(name, ''), 'Inconnu'), 255) AS name,
       left(coalesce(nullif(discipline, ''), 'Non renseigne'), 255) AS label,
       m['respondents']::INT AS respondents, m['median_salary']::INT AS median_salary,
       m['employment_rate'] AS employment_rate, m['pct_managerial'] AS pct_managerial,
       m['pct_full_time'] AS pct_full_time
FROM survey_feed JOIN checks USING (row_id)
WHERE year_read >= 2010
