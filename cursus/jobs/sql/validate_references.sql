WITH checks AS (
    SELECT 'programme.institution_id' AS link, institution_id::VARCHAR AS value,
           institution_id IN (SELECT institution_id FROM institution) AS has_parent FROM programme
    UNION ALL SELECT 'programme.field_id', field_id,
                     field_id IN (SELECT field_id FROM study_field) FROM programme
    UNION ALL SELECT 'admission.programme_id', programme_id,
                     programme_id IN (SELECT programme_id FROM programme) FROM admission
    UNION ALL SELECT 'outcome.programme_id', programme_id,
                     programme_id IN (SELECT programme_id FROM programme) FROM outcome
    UNION ALL SELECT 'admission.year', year, year IN (SELECT year FROM campaign) FROM admission
    UNION ALL SELECT 'outcome.year', year, year IN (SELECT year FROM campaign) FROM outcome
    UNION ALL SELECT 'admission_feed.file_year', file_year,
                     file_year IN (SELECT year FROM campaign) FROM admission_feed
    UNION ALL SELECT 'admission_feed.code', code,
                     code IN (SELECT code FROM institution) FROM admission_feed
    UNION ALL SELECT 'survey_feed.code', code, code IN (SELECT code FROM institution) FROM survey_feed
)
SELECT link, count(value) AS n_checked, count(value) FILTER (NOT has_parent) AS n_orphans,
       count(DISTINCT value) FILTER (NOT has_parent) AS n_orphan_values
FROM unnest(['programme.institution_id', 'programme.field_id', 'admission.programme_id',
             'outcome.programme_id', 'admission.year', 'outcome.year', 'admission_feed.file_year',
             'admission_feed.code', 'survey_feed.code']) AS t(link)
LEFT JOIN checks USING (link)
GROUP BY link
