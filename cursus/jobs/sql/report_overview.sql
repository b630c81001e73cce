SELECT 'admissions' AS section, metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ${admission_kpis}) UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'outcomes', metric, value
FROM (SELECT COLUMNS(* EXCLUDE (avg_pct_full_time))::DOUBLE FROM ${outcome_kpis})
UNPIVOT (value FOR metric IN (COLUMNS(*)))
