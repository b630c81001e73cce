SELECT name,
       CASE WHEN NOT is_created THEN 'stored' WHEN name = institution_name THEN 'created'
            ELSE 'absorbed' END AS resolution,
       institution_ref, institution_name, code
FROM ${resolved_names}
