-- uses: province_calendar, dose_panel, monthly_weather, cyclone_months
WITH doses AS (
    SELECT dose_panel.* REPLACE (canonical AS province)
    FROM dose_panel JOIN canonical_names ON province = spelling
), weather AS (
    SELECT monthly_weather.* REPLACE (canonical AS province), spelling
    FROM monthly_weather JOIN canonical_names ON province = spelling
), joined AS (
    SELECT province, year, month,
        row_number() OVER (PARTITION BY province, year, month ORDER BY report_id, spelling) AS seq,
        doses.* EXCLUDE (province, year, month),
        tp, temperature_avg, rh, weather_data_missing,
        coalesce(cyclone_exposure, 0) AS cyclone_exposure
    FROM province_calendar
    LEFT JOIN doses USING (province, year, month)
    LEFT JOIN weather USING (province, year, month)
    LEFT JOIN cyclone_months USING (province, year, month)
)
SELECT *,
    lag(cyclone_exposure, 1, 0) OVER series AS cyclone_lag1,
    lag(cyclone_exposure, 2, 0) OVER series AS cyclone_lag2,
    lag(cyclone_exposure, 3, 0) OVER series AS cyclone_lag3,
    lag(cyclone_exposure, 4, 0) OVER series AS cyclone_lag4
FROM joined
WINDOW series AS (PARTITION BY province ORDER BY year, month, seq)
