WITH cells AS (
    SELECT 'admissions_' || file_year AS source, row_id, column_name, nullif(cell, '') AS value
    FROM admission_feed UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, published_at, file_year))))
    UNION ALL
    SELECT 'survey_' || degree, row_id, column_name, nullif(cell, '')
    FROM survey_feed UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, published_at, degree))))
)
SELECT source, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, coalesce(max(length(value)), 0)::INT AS max_length,
       coalesce(arg_min(value, row_id) FILTER (value IS NOT NULL), 'N/A') AS example
FROM cells
GROUP BY source, column_name
