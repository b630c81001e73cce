SELECT row_id, survey_year, level, name, label, as_read['respondents'] AS respondents,
       as_read['employment_rate'] AS employment_rate, as_read['pct_managerial'] AS pct_managerial,
       as_read['pct_full_time'] AS pct_full_time, as_read['median_salary'] AS median_salary
FROM ${kept_surveys}
