-- uses: dated_readings
SELECT province, year, month,
    coalesce(sum(rain), 0) AS tp, avg(temperature) AS temperature_avg, avg(humidity) AS rh,
    (count(temperature) = 0 OR count(humidity) = 0)::INT AS weather_data_missing
FROM dated_readings
GROUP BY ALL
