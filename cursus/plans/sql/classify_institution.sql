SELECT row_id, code,
       CASE WHEN regexp_matches(lower(name), 'iut|i\.u\.t') OR lower(track) LIKE '%but%' THEN 'IUT'
            WHEN lower(track) LIKE '%bts%' THEN 'BTS'
            WHEN lower(track) LIKE '%cpge%' OR lower(name) LIKE '%prepa%' THEN 'CPGE'
            WHEN lower(name) LIKE '%univ%' THEN 'Université'
            ELSE 'Autre' END AS kind
FROM ${kept_admissions}
