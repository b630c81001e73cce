SELECT DISTINCT page, unnest(['year', 'field']) AS filter, unnest([year::VARCHAR, f.label]) AS option
FROM (SELECT 'admissions' AS page, programme_id, year FROM admission
      UNION ALL SELECT 'outcomes', programme_id, year FROM outcome)
JOIN programme USING (programme_id)
JOIN study_field f USING (field_id)
