-- uses: district_month_panel, cyclone_months
WITH summed AS (
    SELECT province, year, month, sum(reported)::BIGINT AS districts_reporting,
        sum(rota1) AS rota1, sum(rota2) AS rota2
    FROM district_month_panel
    GROUP BY ALL
), rated AS (
    SELECT *, CASE WHEN lag(rota1, 2) OVER series > 0
        THEN rota2 / lag(rota1, 2) OVER series END AS completion_rate
    FROM summed
    WINDOW series AS (PARTITION BY province ORDER BY year, month)
), changed AS (
    SELECT *, CASE WHEN lag(completion_rate) OVER series > 0
        THEN completion_rate / lag(completion_rate) OVER series - 1 END AS rate_change
    FROM rated
    WINDOW series AS (PARTITION BY province ORDER BY year, month)
)
SELECT changed.*, coalesce(rate_change <= -0.10::DOUBLE, false)::INT AS drop_flag,
    coalesce(cyclone_exposure, 0) AS cyclone_exposure
FROM changed LEFT JOIN cyclone_months USING (province, year, month)
