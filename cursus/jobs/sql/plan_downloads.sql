WITH answers AS (
    SELECT DISTINCT lookup_id, file_name, lower(coalesce(keyword, '')) AS keyword,
           if(http_status < 400 AND json_valid(body), body, NULL) AS body
    FROM catalog_lookups
), resources AS (
    SELECT lookup_id, keyword, unnest(listed) AS resource, generate_subscripts(listed, 1) AS position
    FROM (SELECT *, json_extract(body, '$.resources[*]') AS listed FROM answers)
), choices AS (
    SELECT lookup_id, resource ->> 'url' AS url
    FROM resources
    WHERE lower(resource ->> 'format') IN ('csv', 'text/csv') OR lower(url) LIKE '%.csv'
    QUALIFY row_number() OVER (
        PARTITION BY lookup_id
        ORDER BY contains(lower(coalesce(resource ->> 'title', '')), keyword)
                 OR contains(lower(coalesce(url, '')), keyword) DESC, position) = 1
)
SELECT lookup_id, file_name, url,
       CASE WHEN url IS NULL THEN 'no_url'
            WHEN file_name IN (SELECT file_name FROM feed_files WHERE content IS NOT NULL) THEN 'present'
            ELSE 'fetch' END AS action
FROM answers LEFT JOIN choices USING (lookup_id)
