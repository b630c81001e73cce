SELECT 'admissions_' || file_year AS source, measure, raw AS raw_value, count(*) AS n_rows
FROM ${admission_cells} JOIN admission_feed USING (row_id)
WHERE fails AND measure <> 'row_year' AND file_year IN (SELECT year FROM campaign)
GROUP BY ALL
UNION ALL
SELECT 'survey_' || degree, measure, raw, count(*)
FROM ${survey_cells} JOIN survey_feed USING (row_id) SEMI JOIN ${kept_surveys} USING (row_id)
WHERE fails AND measure <> 'survey_year'
GROUP BY ALL
