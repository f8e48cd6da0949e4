-- uses: monthly_weather
SELECT * FROM monthly_weather JOIN (
    SELECT province, year, month, count(*) AS readings, max(received_at) AS last_received_at
    FROM dated_readings
    GROUP BY ALL
) USING (province, year, month)
