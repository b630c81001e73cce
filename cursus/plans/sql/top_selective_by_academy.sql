SELECT academy, row_number() OVER (PARTITION BY academy ORDER BY access_rate, code, label) AS rank,
       left(label, 70) AS programme, left(name, 50) AS institution,
       access_rate::DOUBLE AS access_rate, applications, level
FROM admission JOIN programme USING (programme_id) JOIN institution USING (institution_id)
WHERE year = 2023 AND access_rate IS NOT NULL AND applications > 50 AND academy IS NOT NULL
QUALIFY rank <= 3
ORDER BY academy, rank
