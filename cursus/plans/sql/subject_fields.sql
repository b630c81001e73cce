-- The rows of "subjects", whose subject is lower-cased, with their field by either list of rules.
SELECT *,
       CASE WHEN regexp_matches(subject, 'info|miage') THEN 'INFO'
            WHEN regexp_matches(subject, 'droit') THEN 'DROIT'
            WHEN regexp_matches(subject, 'gestion|management') THEN 'ECO-GEST'
            WHEN regexp_matches(subject, 'sante|medecine|santé') THEN 'SANTE'
            WHEN regexp_matches(subject, 'lettr|langue') THEN 'LETTR'
            WHEN regexp_matches(subject, 'psycho|socio') THEN 'SHS'
            WHEN regexp_matches(subject, 'math') THEN 'MATH'
            WHEN regexp_matches(subject, 'physique|chimie') THEN 'PHYS-CHIM'
            WHEN regexp_matches(subject, 'biolog') THEN 'BIO'
            WHEN regexp_matches(subject, 'ingenieur|industriel|ingénieur') THEN 'SCI-ING'
            ELSE 'AUTRE' END AS admission_field,
       CASE WHEN regexp_matches(subject, 'info|miage') THEN 'INFO'
            WHEN regexp_matches(subject, 'droit') THEN 'DROIT'
            WHEN regexp_matches(subject, 'deg|gestion|eco') THEN 'ECO-GEST'
            WHEN regexp_matches(subject, 'sante|santé') THEN 'SANTE'
            WHEN regexp_matches(subject, 'lettr|langue') THEN 'LETTR'
            WHEN regexp_matches(subject, 'shs|psycho|socio') THEN 'SHS'
            WHEN regexp_matches(subject, 'math') THEN 'MATH'
            WHEN regexp_matches(subject, 'phy|chim') THEN 'PHYS-CHIM'
            WHEN regexp_matches(subject, 'bio') THEN 'BIO'
            ELSE 'AUTRE' END AS survey_field
FROM subjects
