WITH sections AS (
    SELECT year, 'profile' AS section, level AS item,
           row_number() OVER (PARTITION BY year ORDER BY avg_access_rate NULLS LAST, level) AS position,
           MAP {'n_programmes': n_programmes, 'total_admitted': total_admitted,
                'avg_access_rate': avg_access_rate, 'avg_pct_women': coalesce(avg_pct_women, 0),
                'avg_pct_scholarship': coalesce(avg_pct_scholarship, 0),
                'avg_pct_honours': coalesce(avg_pct_honours, 0)} AS figures
    FROM ${level_profiles}
    UNION ALL
    SELECT year, 'trend', field, row_number() OVER (PARTITION BY year ORDER BY field),
           MAP {'total_admitted': total_admitted, 'avg_access_rate': avg_access_rate}
    FROM ${admission_trend}
    UNION ALL
    SELECT year, 'ranking', programme, position,
           MAP {'access_rate': access_rate, 'applications': applications, 'admitted': admitted}
    FROM ${ranked_admissions}
    WHERE position <= 20
)
SELECT year, section, position::INT AS position, item,
       unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM sections SEMI JOIN campaign USING (year)
