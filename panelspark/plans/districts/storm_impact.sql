-- uses: district_month_panel, placed_storms
WITH hits AS (
    SELECT event_name, province, year, month, max(speed_wind_max_kmh) AS wind
    FROM placed_storms
    WHERE event_name IS NOT NULL
    GROUP BY ALL
), doses AS (
    SELECT province, year, month, rota2,
        lag(rota2) OVER (PARTITION BY district_id ORDER BY year, month) AS earlier
    FROM district_month_panel
    QUALIFY rota2 + earlier IS NOT NULL
)
SELECT event_name, year, month, count(DISTINCT province) AS provinces, max(wind) AS wind_kmh,
    count(rota2) AS districts,
    coalesce(sum(earlier), 0) AS doses_before, coalesce(sum(rota2), 0) AS doses_during,
    CASE WHEN sum(earlier) > 0 THEN sum(rota2) / sum(earlier) - 1 END AS dose_change
FROM hits LEFT JOIN doses USING (province, year, month)
GROUP BY ALL
