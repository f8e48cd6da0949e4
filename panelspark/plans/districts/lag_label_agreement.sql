-- uses: district_month_panel, dose_panel
SELECT district_month_panel.province, count(*) AS reports,
    count(*) FILTER (vaccine_drop_flag = 1 AND drop_flag = 1) AS both_drop,
    count(*) FILTER (vaccine_drop_flag = 1 AND drop_flag = 0) AS row_only,
    count(*) FILTER (vaccine_drop_flag = 0 AND drop_flag = 1) AS month_only,
    count(*) FILTER (vaccine_drop_flag = 0 AND drop_flag = 0) AS neither,
    avg((vaccine_drop_flag = drop_flag)::INT) AS agreement
FROM district_month_panel JOIN dose_panel USING (report_id)
GROUP BY ALL
