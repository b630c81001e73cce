SELECT code, institution_id, name, city, department, region, academy, kind, is_new
FROM ${institutions_after_admissions}
