SELECT institution_ref, label, year, COLUMNS('employment_rate|^pct_')::DOUBLE, median_salary, respondents
FROM ${outcomes_after_load}
JOIN ${programmes_after_surveys} USING (programme_id)
JOIN ${institutions_after_surveys} USING (institution_id)
