-- One row per numeric cell of the kept admission rows.
WITH cells AS (
    SELECT row_id, measure, plain AS raw, plain
    FROM ${kept_admissions} UNPIVOT INCLUDE NULLS (plain FOR measure IN (
        row_year, capacity, applications, admitted,
        access_rate, pct_honours, pct_scholarship, pct_women))
)
FROM ${read_cells}
