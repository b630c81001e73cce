WITH loaded AS (
    SELECT table_name, count(*) AS n_rows, sum(coalesce(admitted, respondents)) AS headcount
    FROM ${warehouse_after_load}
    GROUP BY table_name
)
SELECT table_name, stored.n_rows AS rows_before, coalesce(loaded.n_rows, stored.n_rows) AS n_rows,
       coalesce(loaded.headcount, 0)::BIGINT AS headcount
FROM ${table_sizes} stored LEFT JOIN loaded USING (table_name)
