-- uses: dose_panel
SELECT report_id,
    row_number() OVER (ORDER BY dose_panel.province NULLS LAST, year, month, report_id) AS position,
    nullif(province, '') AS province, year, month, month_start, rota1, rota2, completion_rate,
    vaccine_drop_flag, nullif(remark, '') AS remark
FROM dose_panel
