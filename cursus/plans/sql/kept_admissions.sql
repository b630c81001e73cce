-- Admission rows with a well-formed code and tidy text; measures are still raw.
SELECT row_id, published_at, file_year, trim(code, blank) AS code,
       nullif(nullif(trim(COLUMNS('^(name|city|department|region|academy|track|label)$'), blank),
                     ''), 'nan') AS '\1',
       row_year, capacity, applications, admitted,
       access_rate, pct_honours, pct_scholarship, pct_women
FROM admission_feed, ${white_space} AS w(blank)
WHERE regexp_full_match(trim(code, blank), '[0-9]{7}[A-Z]')
