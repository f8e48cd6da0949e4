-- uses: province_calendar, pooled_weather
WITH by_neighbours AS (
    SELECT *, list_avg([lag(observed) OVER series, lead(observed) OVER series]) AS near
    FROM (SELECT *, unnest(['tp', 'temperature_avg', 'rh']) AS measure FROM province_calendar)
    LEFT JOIN pooled_weather USING (province, year, month, measure)
    WINDOW series AS (PARTITION BY measure, province ORDER BY year, month)
), by_province AS (
    SELECT *, avg(coalesce(observed, near)) OVER (PARTITION BY measure, province) AS own
    FROM by_neighbours
), by_all AS (
    SELECT *, avg(coalesce(observed, near, own)) OVER (PARTITION BY measure) AS overall
    FROM by_province
), filled AS (
    SELECT *, coalesce(observed, near, own, overall) AS value, CASE
        WHEN observed IS NOT NULL THEN 'observed'
        WHEN near IS NOT NULL THEN 'neighbour'
        WHEN own IS NOT NULL THEN 'province'
        WHEN overall IS NOT NULL THEN 'global'
        ELSE 'none'
    END AS origin
    FROM by_all
)
SELECT province, year, month,
    max(value) FILTER (measure = 'tp') AS tp,
    max(value) FILTER (measure = 'temperature_avg') AS temperature_avg,
    max(value) FILTER (measure = 'rh') AS rh,
    max(origin) FILTER (measure = 'tp') AS tp_source,
    max(origin) FILTER (measure = 'temperature_avg') AS temperature_avg_source,
    max(origin) FILTER (measure = 'rh') AS rh_source
FROM filled
GROUP BY ALL
