-- uses: district_month_panel, pooled_weather
WITH paired AS (
    SELECT measure, observed, completion_rate, drop_flag,
        (panel.year - weather.year) * 12 + panel.month - weather.month AS lag_months
    FROM district_month_panel AS panel JOIN pooled_weather AS weather USING (province)
    WHERE rate_change IS NOT NULL AND lag_months IN (1, 2)
)
SELECT measure, lag_months, count(observed) AS pairs,
    nullif(corr(observed, completion_rate), 'nan'::DOUBLE) AS correlation,
    avg(observed) FILTER (drop_flag = 1) AS mean_before_drop,
    avg(observed) FILTER (drop_flag = 0) AS mean_otherwise
FROM unnest(['tp', 'temperature_avg', 'rh']) AS measures(measure)
CROSS JOIN unnest([1, 2]) AS lags(lag_months)
LEFT JOIN paired USING (measure, lag_months)
GROUP BY ALL
