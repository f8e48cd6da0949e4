"""Forecast district-level drops one month ahead, using only data from earlier months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelspark.ml.estimator import StackedClassifier
from panelspark.ml.learner import Learners
from panelspark.ml.stacking import BASE_LEARNERS
from panelspark.operators.balance import sort_partition_settings, ensure_min_partitions
from panelspark.operators.calendar import by_month, event_flags
from panelspark.operators.columns import ensure_flags
from panelspark.plans.districts.panel import read_panel_and_storms
from panelspark.plans.weather.gaps import past_only_weather_features
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import materialize
from panelspark.study import (
    CYCLONE_LAGS,
    DISTRICT_MONTH,
    LAGGED_CYCLONES,
    LAGGED_WEATHER,
    MODEL_SEED,
    PROVINCE_MONTH,
    STUDY_PERIOD,
)

FORECAST_FEATURES = ("rate_lag1", "rate_lag2", *LAGGED_CYCLONES, *LAGGED_WEATHER)


def build_forecast_dataset(
    panel: DataFrame,
    storms: DataFrame,
    weather_lags: DataFrame,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the labelled district-months with their lagged rate, cyclone and weather features.

    The cyclone and weather features are materialized using the optional SQL ``settings``.
    """
    district_window = by_month("district_id")
    rate_lags = {
        f"rate_lag{lag}": F.lag("completion_rate", lag).over(district_window)
        for lag in (1, 2)
    }
    labelled_df = panel.withColumns(rate_lags).filter(col("rate_change").isNotNull())
    # Join storms and weather first. The labelled rows then need only one join, against a
    # materialized table, which lets Spark split skewed province-month partitions.
    study_storms = storms.filter(STUDY_PERIOD.covers(col("year")))
    cyclone_flags = event_flags(
        study_storms, ["province"], dict(zip(LAGGED_CYCLONES, CYCLONE_LAGS))
    )
    lag_features = cyclone_flags.join(weather_lags, list(PROVINCE_MONTH), "full")
    lag_features = materialize(lag_features, "known_before", settings)
    joined_df = ensure_flags(
        labelled_df.join(lag_features, list(PROVINCE_MONTH), "left"), LAGGED_CYCLONES
    )
    actual = col("drop_flag").alias("actual")
    return joined_df.select(*DISTRICT_MONTH, "province", actual, *FORECAST_FEATURES)


def next_month_drop_forecast(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Train the stacked model on earlier years and forecast each district-month of the final year."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    settings = sort_partition_settings(read_table(spark, data_dir, "dose_reports"))
    dataset = build_forecast_dataset(
        panel, storms, past_only_weather_features(spark, data_dir), settings
    )
    dataset = materialize(dataset, "forecast_cases", settings)
    is_test_year = col("year") == STUDY_PERIOD.last_year
    classifier = StackedClassifier(
        FORECAST_FEATURES, DISTRICT_MONTH, "actual", MODEL_SEED, learners
    )
    model = classifier.fit(dataset.filter(~is_test_year))
    return model.transform(ensure_min_partitions(dataset.filter(is_test_year))).drop(
        *FORECAST_FEATURES
    )
