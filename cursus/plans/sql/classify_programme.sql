WITH subjects AS (SELECT row_id, lower(track) AS subject FROM ${kept_admissions})
SELECT row_id,
       CASE WHEN subject LIKE '%master%' THEN 'Master'
            WHEN subject LIKE '%licence pro%' THEN 'Licence Pro'
            WHEN subject LIKE '%licence%' THEN 'Licence'
            WHEN subject LIKE '%but%' THEN 'BUT'
            WHEN subject LIKE '%bts%' THEN 'BTS'
            WHEN subject LIKE '%cpge%' THEN 'CPGE'
            ELSE 'Autre' END AS level,
       admission_field AS field_code
FROM ${subject_fields}
