WITH winners AS (
    SELECT * FROM dose_corrections
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT report_id, w.province, w.district_id, w.district, w.year, w.mes, w.rota1, w.rota2, w.remark,
    coalesce(received_at, issued_at) AS received_at, correction_id
FROM winners AS w LEFT JOIN dose_reports USING (report_id)
WHERE NOT withdrawn
UNION ALL BY NAME
SELECT * FROM dose_reports ANTI JOIN winners USING (report_id)
