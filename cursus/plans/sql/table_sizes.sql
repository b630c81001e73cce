SELECT 'institution' AS table_name, count(*) AS n_rows, 0::BIGINT AS headcount FROM institution
UNION ALL SELECT 'programme', count(*), 0 FROM programme
UNION ALL SELECT 'study_field', count(*), 0 FROM study_field
UNION ALL SELECT 'campaign', count(*), 0 FROM campaign
UNION ALL SELECT 'admission', count(*), coalesce(sum(admitted), 0)::BIGINT FROM admission
UNION ALL SELECT 'outcome', count(*), coalesce(sum(respondents), 0)::BIGINT FROM outcome
