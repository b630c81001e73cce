WITH early_rows AS (FROM admission_feed WHERE file_year < 2022), stopped AS (
    WITH admission_feed AS (FROM early_rows),
         early_institution AS ${institutions_after_admissions},
         early_programme AS ${programmes_after_admissions},
         early_admission AS ${admissions_after_load}
    FROM (WITH institution AS (FROM early_institution), programme AS (FROM early_programme),
               admission AS (FROM early_admission)
          FROM ${table_sizes})
)
SELECT 'stopped' AS phase, * FROM stopped
UNION ALL
SELECT unnest(['resumed', 'repeated']), table_name, n_rows, headcount FROM ${load_all}
