SELECT programme_id, year, i.code, name AS institution, city, department, region, academy, kind,
       p.label AS programme, level, f.label AS field, sector, capacity, applications, admitted,
       COLUMNS('access_rate|^pct_')::DOUBLE
FROM admission
JOIN programme p USING (programme_id)
JOIN institution i USING (institution_id)
JOIN study_field f USING (field_id)
JOIN campaign USING (year)
