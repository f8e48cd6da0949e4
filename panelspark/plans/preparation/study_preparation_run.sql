-- uses: feature_table
WITH stages AS (
    SELECT unnest(
        ['dose_panel', 'monthly_weather', 'cyclone_months', 'merged_panel', 'feature_table']
    ) AS stage
)
SELECT stage, count(flag) AS row_count, count(DISTINCT nullif(province, '')) AS provinces,
    count(*) FILTER (flag = 1) AS flagged
FROM stages LEFT JOIN (
    SELECT 'dose_panel' AS stage, province, vaccine_drop_flag AS flag FROM dose_panel
    UNION ALL SELECT 'monthly_weather', province, weather_data_missing FROM monthly_weather
    UNION ALL SELECT 'cyclone_months', province, cyclone_exposure FROM cyclone_months
    UNION ALL SELECT 'merged_panel', province, cyclone_exposure FROM merged_panel
    UNION ALL SELECT 'feature_table', province, weather_data_missing FROM feature_table
) USING (stage)
GROUP BY stage
