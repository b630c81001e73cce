WITH all_rows AS (
    SELECT 'institution' AS table_name, 'all' AS slice,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells, 0 AS people FROM institution
    UNION ALL SELECT 'programme', 'all', [UNPACK(COLUMNS(*)::VARCHAR)], 0 FROM programme
    UNION ALL SELECT 'study_field', 'all', [UNPACK(COLUMNS(*)::VARCHAR)], 0 FROM study_field
    UNION ALL SELECT 'campaign', 'all', [UNPACK(COLUMNS(*)::VARCHAR)], 0 FROM campaign
    UNION ALL SELECT 'admission', year, [UNPACK(COLUMNS(*)::VARCHAR)], admitted FROM admission
    UNION ALL SELECT 'outcome', year, [UNPACK(COLUMNS(*)::VARCHAR)], respondents FROM outcome
    -- An empty dimension still has its row.
    UNION ALL SELECT unnest(['institution', 'programme', 'study_field', 'campaign']), 'all', NULL, 0
)
SELECT table_name, slice, count(cells) AS n_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_nulls,
       coalesce(sum(people), 0)::BIGINT AS headcount
FROM all_rows
GROUP BY table_name, slice
