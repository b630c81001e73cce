-- Every rankable fact with its rank in its field and its position in its year.
SELECT programme_id, code, p.label AS full_label,
       row_number() OVER (PARTITION BY year ORDER BY access_rate, code, p.label) AS position,
       count(*) OVER (PARTITION BY field_id, year) AS n_ranked,
       left(name, 60) AS institution, academy, field, level, left(p.label, 80) AS programme,
       access_rate::DOUBLE AS access_rate, admitted, applications,
       rank() OVER (PARTITION BY field_id, year ORDER BY access_rate) AS selectivity_rank, year
FROM admission
JOIN programme p USING (programme_id)
JOIN institution USING (institution_id)
JOIN (SELECT field_id, label AS field FROM study_field) USING (field_id)
WHERE access_rate > 0 AND applications > 10
  AND p.label <> 'Non renseigne' AND field <> 'Autre' AND level <> 'Autre'
