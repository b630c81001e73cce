SELECT i.code, p.label, programme_id, level, f.code AS field_code, p.is_new
FROM ${programmes_after_admissions} p
JOIN ${institutions_after_admissions} i USING (institution_id)
LEFT JOIN study_field f USING (field_id)
