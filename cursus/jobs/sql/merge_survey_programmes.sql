SELECT institution_ref, p.label, programme_id, level, f.code AS field_code, is_new
FROM ${programmes_after_surveys} p
JOIN ${institutions_after_surveys} USING (institution_id)
LEFT JOIN study_field f USING (field_id)
