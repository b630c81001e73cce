SELECT row_id, m.institution_id AS id_by_name, i.institution_id AS id_by_code,
       CASE WHEN id_by_name = id_by_code THEN 'agree'
            WHEN id_by_name <> id_by_code THEN 'conflict'
            WHEN id_by_name IS NOT NULL THEN 'name_only'
            WHEN id_by_code IS NOT NULL THEN 'code_only'
            ELSE 'unmatched' END AS verdict
FROM (SELECT row_id, name, trim(code, ${white_space}) AS code FROM ${kept_surveys}) s
JOIN ${join_name_contains} m USING (name)
LEFT JOIN institution i ON i.code = s.code
