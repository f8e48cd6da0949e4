-- uses: pooled_weather, study_months
WITH wanted AS (
    SELECT * FROM (SELECT DISTINCT province FROM pooled_weather), study_months
), aged AS (
    SELECT wanted.*, measure, observed,
        (wanted.year - seen.year) * 12 + wanted.month - seen.month AS age
    FROM wanted
    LEFT JOIN (SELECT * FROM pooled_weather WHERE observed IS NOT NULL) AS seen USING (province)
)
SELECT province, year, month,
    arg_min(observed, age) FILTER (measure = 'tp' AND age >= 1) AS tp_lag1,
    arg_min(observed, age) FILTER (measure = 'tp' AND age >= 2) AS tp_lag2,
    arg_min(observed, age) FILTER (measure = 'temperature_avg' AND age >= 1) AS temperature_avg_lag1,
    arg_min(observed, age) FILTER (measure = 'temperature_avg' AND age >= 2) AS temperature_avg_lag2,
    arg_min(observed, age) FILTER (measure = 'rh' AND age >= 1) AS rh_lag1,
    arg_min(observed, age) FILTER (measure = 'rh' AND age >= 2) AS rh_lag2
FROM aged
GROUP BY ALL
