-- uses: latest_reports, study_months
WITH districts AS (
    SELECT district_id, first(province ORDER BY received_at DESC, report_id DESC) AS province
    FROM latest_reports
    GROUP BY district_id
), lagged AS (
    SELECT district_id, year, month, districts.province, (report_id IS NOT NULL)::INT AS reported,
        report_id, rota1, rota2,
        lag(rota1, 2) OVER (PARTITION BY district_id ORDER BY year, month) AS rota1_lag2
    FROM districts CROSS JOIN study_months
    LEFT JOIN latest_reports USING (district_id, year, month)
), rated AS (
    SELECT *, CASE WHEN rota1_lag2 > 0 THEN rota2 / rota1_lag2 END AS completion_rate FROM lagged
), changed AS (
    SELECT *, CASE WHEN lag(completion_rate) OVER series > 0
        THEN completion_rate / lag(completion_rate) OVER series - 1 END AS rate_change
    FROM rated
    WINDOW series AS (PARTITION BY district_id ORDER BY year, month)
)
SELECT *, coalesce(rate_change <= -0.10::DOUBLE, false)::INT AS drop_flag FROM changed
