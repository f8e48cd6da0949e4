-- The valid storm rows, repeats included.
-- uses: numbered_storms
SELECT province, year, month_number AS month, event_name, speed_wind_max_kmh
FROM numbered_storms
WHERE province IS NOT NULL AND month_number IS NOT NULL AND year BETWEEN 1000 AND 9999
