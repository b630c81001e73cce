WITH one_year AS (FROM admission_feed WHERE file_year = 2022),
     one_degree AS (FROM survey_feed WHERE degree = 'master')
FROM (
    WITH admission_feed AS (FROM one_year), survey_feed AS (FROM one_degree),
         grown_institution AS MATERIALIZED ${institutions_after_admissions},
         grown_programme AS MATERIALIZED ${programmes_after_admissions},
         grown_admission AS MATERIALIZED ${admissions_after_load}
    FROM (
        WITH institution AS (FROM grown_institution), programme AS (FROM grown_programme),
             admission AS (FROM grown_admission),
             final_institution AS ${institutions_after_surveys},
             final_programme AS ${programmes_after_surveys},
             final_outcome AS ${outcomes_after_load}
        SELECT 'admissions_2022' AS phase, * FROM ${table_slices}
        UNION ALL (
            WITH institution AS (FROM final_institution), programme AS (FROM final_programme),
                 outcome AS (FROM final_outcome)
            SELECT 'survey_master', * FROM ${table_slices}
        )
    )
)
