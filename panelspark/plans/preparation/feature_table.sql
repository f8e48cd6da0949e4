-- uses: merged_panel
WITH measures AS (
    SELECT province, year, month, seq,
        unnest(['tp', 'temperature_avg', 'rh']) AS measure, unnest([tp, temperature_avg, rh]) AS v0
    FROM merged_panel
), by_neighbours AS (
    SELECT *, coalesce(v0, list_avg([lag(v0) OVER series, lead(v0) OVER series])) AS v1
    FROM measures
    WINDOW series AS (PARTITION BY measure, province ORDER BY year, month, seq)
), by_province AS (
    SELECT *, coalesce(v1, avg(v1) OVER (PARTITION BY measure, province)) AS v2 FROM by_neighbours
), by_all AS (
    SELECT *, coalesce(v2, avg(v2) OVER (PARTITION BY measure)) AS v3 FROM by_province
), lagged AS (
    SELECT province, year, month, seq, measure || '_lag' || n AS name,
        lag(v3, n) OVER (PARTITION BY measure, n, province ORDER BY year, month, seq) AS l0
    FROM by_all, range(1, 3) AS lags(n)
), lags_by_province AS (
    SELECT *, coalesce(l0, avg(l0) OVER (PARTITION BY name, province)) AS l1 FROM lagged
), lags_by_all AS (
    SELECT *, coalesce(l1, avg(l1) OVER (PARTITION BY name)) AS l2 FROM lags_by_province
), wide AS (
    SELECT province, year, month, seq,
        max(l2) FILTER (name = 'tp_lag1') AS tp_lag1,
        max(l2) FILTER (name = 'tp_lag2') AS tp_lag2,
        max(l2) FILTER (name = 'temperature_avg_lag1') AS temperature_avg_lag1,
        max(l2) FILTER (name = 'temperature_avg_lag2') AS temperature_avg_lag2,
        max(l2) FILTER (name = 'rh_lag1') AS rh_lag1,
        max(l2) FILTER (name = 'rh_lag2') AS rh_lag2
    FROM lags_by_all
    GROUP BY ALL
)
SELECT * EXCLUDE (tp, temperature_avg, rh)
    REPLACE ((tp + temperature_avg + rh IS NULL)::INT AS weather_data_missing)
FROM merged_panel JOIN wide USING (province, year, month, seq)
