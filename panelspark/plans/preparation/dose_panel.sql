-- uses: dated_reports
WITH lagged AS (
    SELECT *,
        CASE WHEN province IS NOT NULL THEN lag(rota1, 2) OVER series END AS rota1_lag2,
        CASE WHEN province IS NOT NULL THEN lag(rota2) OVER series END AS rota2_lag1
    FROM dated_reports
    WINDOW series AS (PARTITION BY province ORDER BY year, month, report_id)
), rated AS (
    SELECT *, nullif(rota2 / rota1_lag2, 'nan'::DOUBLE) AS completion_rate FROM lagged
), changed AS (
    SELECT *, nullif(completion_rate / lag(completion_rate) OVER series, 'nan'::DOUBLE) - 1 AS change
    FROM rated
    WINDOW series AS (PARTITION BY province ORDER BY year, month, report_id)
)
SELECT report_id, province, year, month, district_id, district,
    make_date(year, month, 1) AS month_start,
    coalesce(rota1, 0) AS rota1, coalesce(rota2, 0) AS rota2, remark, received_at,
    rota1_lag2, rota2_lag1, completion_rate, change AS completion_rate_pct_change,
    coalesce(change <= -0.10::DOUBLE, false)::INT AS vaccine_drop_flag,
    (changed.rota1 IS NULL OR changed.rota2 IS NULL)::INT AS rota_data_missing
FROM changed
