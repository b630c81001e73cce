SELECT row_id, i.institution_id, programme_id,
       CASE WHEN i.institution_id IS NULL THEN 'no_institution'
            WHEN programme_id IS NULL THEN 'no_programme'
            ELSE 'matched' END AS status
FROM ${checked_admissions} a
LEFT JOIN institution i USING (code)
LEFT JOIN programme p ON p.institution_id = i.institution_id AND p.label = a.label
