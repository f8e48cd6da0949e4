-- uses: feature_table
SELECT province, year, month, seq, vaccine_drop_flag AS label,
    coalesce(rota1_lag2, 0) AS rota1_lag2, coalesce(rota2_lag1, 0) AS rota2_lag1,
    CASE WHEN isfinite(completion_rate) THEN completion_rate ELSE 0 END AS completion_rate,
    rota_data_missing::DOUBLE AS rota_data_missing,
    weather_data_missing::DOUBLE AS weather_data_missing,
    coalesce(tp_lag1, 0) AS tp_lag1, coalesce(tp_lag2, 0) AS tp_lag2,
    coalesce(temperature_avg_lag1, 0) AS temperature_avg_lag1,
    coalesce(temperature_avg_lag2, 0) AS temperature_avg_lag2,
    coalesce(rh_lag1, 0) AS rh_lag1, coalesce(rh_lag2, 0) AS rh_lag2
FROM feature_table
WHERE vaccine_drop_flag IS NOT NULL
