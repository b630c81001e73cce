WITH latest AS (
    SELECT code, attribute, left(value, if(attribute = 'name', 255, 100)) AS feed_value, row_id
    FROM ${kept_admissions} UNPIVOT (value FOR attribute IN (name, city, department, region, academy))
    QUALIFY row_number() OVER (PARTITION BY code, attribute ORDER BY file_year DESC, row_id DESC) = 1
), stored AS (
    FROM institution UNPIVOT INCLUDE NULLS (
        stored_value FOR attribute IN (name, city, department, region, academy))
)
SELECT institution_id, attribute, stored_value, feed_value, row_id
FROM stored JOIN latest USING (code, attribute)
WHERE stored_value IS DISTINCT FROM feed_value
