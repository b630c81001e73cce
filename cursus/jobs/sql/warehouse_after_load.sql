-- The rows of the four tables that a whole load changes, stacked and tagged with their table.
WITH grown_institution AS MATERIALIZED ${institutions_after_admissions},
     grown_programme AS MATERIALIZED ${programmes_after_admissions}
SELECT 'admission' AS table_name, * FROM ${admissions_after_load}
UNION ALL BY NAME (
    WITH institution AS (FROM grown_institution), programme AS (FROM grown_programme)
    SELECT 'institution' AS table_name, * FROM ${institutions_after_surveys}
    UNION ALL BY NAME SELECT 'programme' AS table_name, * FROM ${programmes_after_surveys}
    UNION ALL BY NAME SELECT 'outcome' AS table_name, * FROM ${outcomes_after_load}
)
