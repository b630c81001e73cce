SELECT row_id, reasons IS NULL AS valid, reasons, capacity, applications, admitted,
       COLUMNS('access_rate|^pct_')::DOUBLE
FROM ${checked_admissions}
