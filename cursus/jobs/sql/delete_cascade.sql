WITH institutions AS (
    FROM institution
    ANTI JOIN (SELECT trim(code, ${white_space}) AS code FROM closure_requests) USING (code)
), programmes AS (
    FROM programme SEMI JOIN institutions USING (institution_id)
)
SELECT table_name, id, count(*) AS n_rows
FROM (SELECT 'institution' AS table_name, institution_id AS id FROM institutions
      UNION ALL SELECT 'programme', programme_id FROM programmes
      UNION ALL SELECT 'admission', programme_id FROM admission SEMI JOIN programmes USING (programme_id)
      UNION ALL SELECT 'outcome', programme_id FROM outcome SEMI JOIN programmes USING (programme_id))
GROUP BY table_name, id
