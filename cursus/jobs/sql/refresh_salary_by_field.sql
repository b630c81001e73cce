WITH loaded AS MATERIALIZED ${warehouse_after_load}
FROM (WITH programme AS (SELECT programme_id, field_id FROM loaded WHERE table_name = 'programme'),
           outcome AS (SELECT * EXCLUDE (field_id) FROM loaded WHERE table_name = 'outcome')
      FROM ${salary_by_field})
ORDER BY avg_median_salary DESC, field, sector NULLS LAST
