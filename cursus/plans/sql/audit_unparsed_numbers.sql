WITH cells AS (
    SELECT *, replace(replace(trim(raw, ${white_space}), ',', '.'), ' ', '') AS plain
    FROM (SELECT 'admissions' AS feed, measure, raw FROM ${admission_cells}
          WHERE value IS NULL AND measure <> 'row_year'
          UNION ALL
          SELECT 'survey', measure, raw FROM ${survey_cells} SEMI JOIN ${kept_surveys} USING (row_id)
          WHERE value IS NULL)
    WHERE raw IS NOT NULL
)
SELECT feed, measure, raw AS raw_value, count(*) AS n_rows, value AS recovered
FROM ${read_cells}
GROUP BY ALL
