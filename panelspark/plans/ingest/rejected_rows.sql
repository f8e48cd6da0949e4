-- uses: numbered_storms
WITH source_rows AS (
    SELECT 'dose' AS source, report_id, province AS raw_province, year, mes AS raw_period,
        mes IN (SELECT name FROM month_names) AS has_period
    FROM dose_reports
    UNION ALL
    SELECT 'weather', NULL, province, year, week::VARCHAR, week BETWEEN 0 AND 53 FROM weather_weeks
    UNION ALL
    SELECT 'cyclone', NULL, affected_areas, year, month, month_number > 0 FROM numbered_storms
)
SELECT source, report_id, raw_province, year, raw_period, CASE
    WHEN (year BETWEEN 1000 AND 9999) IS NOT TRUE THEN 'year'
    WHEN has_period IS NOT TRUE THEN 'period'
    WHEN canonical IS NULL THEN 'province'
END AS reason
FROM source_rows LEFT JOIN canonical_names ON raw_province = spelling
WHERE reason IS NOT NULL
