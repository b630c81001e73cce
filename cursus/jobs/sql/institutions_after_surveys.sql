-- Unmatched names are taken one at a time; the list holds those that have become institutions.
WITH RECURSIVE unmatched AS MATERIALIZED (
    SELECT name, lower(left(name, 25)) AS probe, row_number() OVER (ORDER BY min(turn)) AS step
    FROM ${kept_surveys}
    WHERE name IN (SELECT name FROM ${join_name_contains} WHERE institution_id IS NULL)
    GROUP BY name
), walk AS (
    SELECT 0::BIGINT AS step, []::VARCHAR[] AS created
    UNION ALL
    SELECT u.step, CASE WHEN len([c FOR c IN created IF contains(lower(c), probe)]) > 0 THEN created
                        ELSE list_append(created, name) END
    FROM walk JOIN unmatched u ON u.step = walk.step + 1
), created AS (
    SELECT unnest(created) AS name, generate_subscripts(created, 1) AS serial
    FROM (FROM walk ORDER BY step DESC LIMIT 1)
), taken AS (
    SELECT try_cast(code[2:] AS BIGINT) AS number
    FROM institution WHERE regexp_full_match(code, 'I[0-9]{7}')
), free AS (
    -- Codes go on from the highest one. After the last of seven digits, they fill the gaps from 0.
    SELECT number, row_number() OVER (ORDER BY step) AS serial
    FROM (
        SELECT step, ((SELECT coalesce(max(number), 0) FROM taken) + step) % 10000000 AS number
        FROM (SELECT row_number() OVER () AS step
              FROM (SELECT number FROM taken UNION ALL SELECT serial FROM created))
    ) ANTI JOIN taken USING (number)
)
SELECT institution_id, code, name, code AS institution_ref, false AS is_created FROM institution
UNION ALL
SELECT (SELECT greatest(max(institution_id), 0) FROM institution) + serial,
       printf('I%07d', number), name, 'new:' || name, true
FROM created JOIN free USING (serial)
