WITH loaded_programme AS ${programmes_after_admissions}, loaded_admission AS ${admissions_after_load}
FROM (WITH programme AS (FROM loaded_programme), admission AS (FROM loaded_admission)
      FROM ${admission_trend})
ORDER BY field, year
