WITH keys AS (
    SELECT 'institution' AS table_name, [code] AS key FROM institution
    UNION ALL SELECT 'study_field', [code] FROM study_field
    UNION ALL SELECT 'campaign', [year::VARCHAR] FROM campaign
    UNION ALL SELECT 'programme', [institution_id::VARCHAR, label] FROM programme
    UNION ALL SELECT 'admission', [programme_id::VARCHAR, year::VARCHAR] FROM admission
    UNION ALL SELECT 'outcome', [programme_id::VARCHAR, year::VARCHAR] FROM outcome
    UNION ALL SELECT 'admission_feed', [code, label, file_year::VARCHAR] FROM admission_feed
    UNION ALL SELECT 'survey_feed', [name, discipline, degree, survey_year, situation] FROM survey_feed
), counted AS (
    SELECT table_name, list_count(key) = len(key) AS is_whole, count(*) AS n
    FROM keys
    GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS n_null_keys,
       count(*) FILTER (is_whole) AS n_keys, count(*) FILTER (is_whole AND n > 1) AS n_repeated_keys,
       coalesce(max(n) FILTER (is_whole), 0) AS max_rows
FROM unnest(['institution', 'study_field', 'campaign', 'programme', 'admission', 'outcome',
             'admission_feed', 'survey_feed']) AS t(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
