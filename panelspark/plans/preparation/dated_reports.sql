-- The reports with a valid year and month, and only finite doses.
-- uses: month_names
SELECT report_id, province, year, number AS month, district_id, district, remark, received_at,
    CASE WHEN isfinite(rota1) THEN rota1 END AS rota1,
    CASE WHEN isfinite(rota2) THEN rota2 END AS rota2
FROM dose_reports JOIN month_names ON mes = name
WHERE year BETWEEN 1000 AND 9999
