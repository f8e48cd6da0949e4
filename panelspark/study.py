"""Study constants: period, key columns, measures, labels and features."""

from panelspark.operators.calendar import Period

STUDY_PERIOD = Period(2017, 2022)

PROVINCE_MONTH = ("province", "year", "month")
DISTRICT_MONTH = ("district_id", "year", "month")
# A province-month has multiple panel rows; ``seq`` is the row number within it.
PANEL_ORDER = ("year", "month", "seq")
PANEL_KEY = ("province", *PANEL_ORDER)

# Second doses are due this many periods after first doses.
DOSE_INTERVAL = 2
DROP_PCT = 10
LABEL = "vaccine_drop_flag"
# Alternative label columns, mapped to their drop thresholds in percent.
ALTERNATIVE_LABELS = {"drop_5": 5, "drop_15": 15, "drop_20": 20}

WEATHER_MEASURES = ("tp", "temperature_avg", "rh")
WEATHER_LAGS = (1, 2)
CYCLONE_LAGS = (1, 2, 3, 4)

LAGGED_WEATHER = tuple(
    f"{name}_lag{lag}" for name in WEATHER_MEASURES for lag in WEATHER_LAGS
)
LAGGED_CYCLONES = tuple(f"cyclone_lag{lag}" for lag in CYCLONE_LAGS)
DOSE_FEATURES = ("rota1_lag2", "rota2_lag1", "completion_rate", "rota_data_missing")
WEATHER_FEATURES = ("weather_data_missing", *LAGGED_WEATHER)
CYCLONE_FEATURES = ("cyclone_exposure", *LAGGED_CYCLONES)
FULL_FEATURES = (*DOSE_FEATURES, *WEATHER_FEATURES)

MODEL_SEED = 42
VALIDATION_SEEDS = (0, 1, 2, 3, 4)
