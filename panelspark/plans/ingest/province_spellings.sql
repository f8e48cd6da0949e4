-- uses: canonical_names
SELECT raw_name, canonical AS province,
    count(*) FILTER (source = 'dose') AS dose_rows,
    count(*) FILTER (source = 'weather') AS weather_rows,
    count(*) FILTER (source = 'cyclone') AS cyclone_rows
FROM (
    SELECT 'dose' AS source, province AS raw_name FROM dose_reports
    UNION ALL SELECT 'weather', province FROM weather_weeks
    UNION ALL SELECT 'cyclone', affected_areas FROM cyclone_events
) LEFT JOIN canonical_names ON raw_name = spelling
WHERE raw_name IS NOT NULL
GROUP BY ALL
