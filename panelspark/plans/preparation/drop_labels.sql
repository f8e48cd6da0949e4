-- uses: merged_panel
WITH changed AS (
    SELECT province, year, month, seq, completion_rate,
        nullif(completion_rate / lag(completion_rate) OVER series, 'nan'::DOUBLE) - 1 AS rate_change,
        vaccine_drop_flag
    FROM merged_panel
    WINDOW series AS (PARTITION BY province ORDER BY year, month, seq)
)
SELECT *,
    coalesce(rate_change <= -0.05::DOUBLE, false)::INT AS drop_5,
    coalesce(rate_change <= -0.15::DOUBLE, false)::INT AS drop_15,
    coalesce(rate_change <= -0.20::DOUBLE, false)::INT AS drop_20
FROM changed
