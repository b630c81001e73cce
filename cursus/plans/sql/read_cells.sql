-- The rows of "cells" (row_id, measure, plain) with the number in each, as read and as stored.
WITH numbers AS (
    SELECT *, CASE WHEN regexp_full_match(plain, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                    AND isfinite(try_cast(plain AS DOUBLE))
                   THEN try_cast(plain AS DOUBLE) END AS value,
           regexp_matches(measure, '^pct_|_rate$') AS is_percentage
    FROM cells
), rounded AS (
    SELECT *, CASE WHEN value IS NULL THEN NULL
                   WHEN abs(value) < 0.001 THEN 0
                   WHEN is_percentage THEN try_cast(plain AS DECIMAL(18, 2))
                   ELSE try_cast(plain AS DECIMAL(16, 0)) END AS rounded
    FROM numbers
)
SELECT *,
       value IS NOT NULL AND NOT coalesce(
           rounded BETWEEN if(measure IN ('capacity', 'median_salary'), 1, 0)
                       AND if(is_percentage, 100, 2147483647), false) AS fails,
       if(fails, NULL, rounded) AS stored
FROM rounded
