SELECT make_timestamp(epoch_us(published_at))::DATE AS day, file_year, count(*) AS n_rows,
       count(*) - count(c.row_id) AS n_bad_code, count(reasons) AS n_invalid,
       count(c.row_id) - count(reasons) AS n_valid
FROM admission_feed f LEFT JOIN ${checked_admissions} c ON c.row_id = f.row_id
GROUP BY ALL
