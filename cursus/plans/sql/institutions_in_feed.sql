FROM institution WHERE code IN (SELECT code FROM ${kept_admissions})
