-- uses: district_month_panel
SELECT district_id, year, month, report_id,
    lag(completion_rate) OVER (PARTITION BY district_id ORDER BY year, month) AS rate_before,
    completion_rate, rate_change
FROM district_month_panel
QUALIFY drop_flag = 1
