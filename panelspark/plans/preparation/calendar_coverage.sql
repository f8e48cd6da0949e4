-- uses: merged_panel
WITH merged AS (
    SELECT province, year, month, count(DISTINCT report_id) AS dose_rows,
        count(DISTINCT district_id) AS districts, count(tp) AS with_weather, count(*) AS merged_rows
    FROM merged_panel
    GROUP BY ALL
), storms AS (
    SELECT province, year, month, count(*) AS listed FROM placed_storms GROUP BY ALL
)
SELECT province, year, month, dose_rows, districts,
    with_weather // greatest(dose_rows, 1) AS weather_rows,
    coalesce(listed, 0) AS cyclone_rows, merged_rows
FROM merged LEFT JOIN storms USING (province, year, month)
