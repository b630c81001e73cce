WITH RECURSIVE sightings AS (
    SELECT DISTINCT trim(code, blank) AS code, lower(trim(name, blank)) AS name
    FROM (SELECT code, name, true AS is_stored FROM institution
          UNION ALL SELECT code, name, false FROM admission_feed
          UNION ALL SELECT code, name, false FROM survey_feed) s,
         ${white_space} AS w(blank)
    WHERE is_stored OR regexp_full_match(trim(s.code, blank), '[0-9]{7}[A-Z]')
), links AS (
    SELECT DISTINCT a.code, b.code AS other
    FROM sightings a JOIN sightings b USING (name)
    WHERE name NOT IN ('', 'nan')
), reach AS (
    SELECT code, code AS reached FROM sightings
    UNION
    SELECT reach.code, other FROM reach JOIN links ON links.code = reached
)
SELECT code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY code
