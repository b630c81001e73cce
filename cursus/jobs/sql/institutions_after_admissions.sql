SELECT *, false AS is_new FROM institution
UNION ALL BY NAME
SELECT (SELECT greatest(max(institution_id), 0) FROM institution)
           + row_number() OVER (ORDER BY file_year, row_id) AS institution_id,
       code, left(coalesce(name, ''), 255) AS name,
       left(COLUMNS('^(city|department|region|academy)$'), 100) AS '\1', kind, true AS is_new
FROM (FROM ${kept_admissions} JOIN ${classify_institution} USING (row_id, code)
      WHERE file_year IN (SELECT year FROM campaign) AND code NOT IN (SELECT code FROM institution)
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_year, row_id) = 1)
