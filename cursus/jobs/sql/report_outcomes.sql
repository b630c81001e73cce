WITH sections AS (
    SELECT 'kpis' AS section, 1 AS position, NULL AS item, NULL::INT AS year,
           MAP {'n_measures': n_measures, 'avg_employment_rate': avg_employment_rate,
                'avg_median_salary': avg_median_salary,
                'avg_pct_managerial': avg_pct_managerial} AS figures
    FROM ${outcome_kpis}
    UNION ALL
    SELECT 'salary', row_number() OVER (ORDER BY avg_median_salary DESC, field, sector), field, NULL,
           MAP {'n_programmes': n_programmes, 'avg_median_salary': avg_median_salary,
                'avg_pct_managerial': avg_pct_managerial, 'avg_pct_full_time': avg_pct_full_time}
    FROM ${salary_by_field}
    UNION ALL
    SELECT 'trend', row_number() OVER (ORDER BY field, year), field, year,
           MAP {'avg_median_salary': avg_median_salary, 'avg_employment_rate': avg_employment_rate}
    FROM ${outcome_trend}
    QUALIFY dense_rank() OVER (ORDER BY field) <= 5
    UNION ALL
    SELECT 'top', position, programme, NULL,
           MAP {'employment_rate': employment_rate, 'median_salary': median_salary,
                'pct_managerial': pct_managerial, 'score': score}
    FROM ${score_leaders}
)
SELECT section, position::INT AS position, item, year,
       unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM sections
