-- uses: dated_readings, canonical_names
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY canonical, monday ORDER BY rain DESC NULLS LAST) AS n
    FROM dated_readings JOIN canonical_names ON province = spelling
)
SELECT canonical AS province, year, month, count(*) AS readings,
    count(*) FILTER (temperature IS NOT NULL AND tmin > tmax) AS swapped_temperatures,
    count(*) FILTER (humidity < 0 OR humidity > 100) AS impossible_humidity,
    count(*) FILTER (rain < 0) AS negative_rainfall,
    count(*) FILTER (n > 1) AS repeated_readings,
    coalesce(sum(rain) FILTER (n > 1), 0) AS surplus_tp
FROM ranked
GROUP BY canonical, year, month
HAVING swapped_temperatures + impossible_humidity + negative_rainfall + repeated_readings > 0
