SELECT row_id, reasons IS NULL AS valid, reasons, respondents, median_salary,
       COLUMNS('employment_rate|^pct_')::DOUBLE
FROM ${kept_surveys}
