"""Data quality checks for weather readings and backtests of imputation methods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    sqrt,
    try_divide,
)

from panelspark.functions.numbers import finite, mean_ignoring_nulls
from panelspark.operators.calendar import by_month, complete_calendar
from panelspark.operators.columns import alias_columns
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.plans.preparation.weather import (
    normalize_readings,
    read_canonical_monthly_weather,
)
from panelspark.sources.tables import read_aliases, read_table
from panelspark.study import PROVINCE_MONTH, STUDY_PERIOD, WEATHER_MEASURES


def weather_reading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the province-months with physically impossible or duplicate weather readings.

    The monthly aggregation uses readings as is, so a duplicated week's rainfall is counted twice.
    ``surplus_tp`` is the rainfall in excess of each week's largest reading.
    """
    normalized_df = normalize_readings(read_table(spark, data_dir, "weather_weeks"))
    tmin, tmax, tp, rh = (finite(col(name)) for name in ("tmin", "tmax", "tp", "rh"))
    violation_counts = {
        "swapped_temperatures": count_if(tmin > tmax),
        "impossible_humidity": count_if(~rh.between(0, 100)),
        "negative_rainfall": count_if(tp < 0),
        "repeated_readings": count("*") - 1,
    }
    surplus_tp = coalesce(F.sum(tp) - F.max(tp), lit(0.0))
    weekly_aggregates = {
        "readings": count("*"),
        **violation_counts,
        "surplus_tp": surplus_tp,
    }
    return (
        with_canonical_province(normalized_df, read_aliases(spark, data_dir))
        .groupBy(*PROVINCE_MONTH, "monday")
        .agg(*alias_columns(weekly_aggregates))
        .groupBy(*PROVINCE_MONTH)
        .agg(*(F.sum(name).alias(name) for name in weekly_aggregates))
        .filter(greatest(*violation_counts) > 0)
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three imputation methods by leave-one-out validation on the observed months.

    The methods average the adjacent months (``neighbours``), all of the province's other months
    (``province``) or the same month in its other years (``season``). Only months that all three can
    impute are scored, so their errors are comparable.
    """
    observed_df = read_canonical_monthly_weather(spark, data_dir).select(
        *PROVINCE_MONTH, *WEATHER_MEASURES
    )
    long_df = complete_calendar(observed_df, ["province"], STUDY_PERIOD).unpivot(
        list(PROVINCE_MONTH), list(WEATHER_MEASURES), "measure", "value"
    )
    window = by_month("province", "measure")
    estimates = {
        "neighbours": mean_ignoring_nulls(
            lag("value").over(window), lead("value").over(window)
        ),
        "province": _leave_one_out_mean("province", "measure"),
        "season": _leave_one_out_mean("province", "measure", "month"),
    }
    error = col("guess") - col("value")
    return (
        long_df.select("measure", "value", *alias_columns(estimates))
        .dropna()
        .unpivot(["measure", "value"], list(estimates), "method", "guess")
        .groupBy("measure", "method")
        .agg(
            count("*").alias("months"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error**2)).alias("rms_error"),
        )
    )


def _leave_one_out_mean(*partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols)
    other_count = count("value").over(window) - 1
    return try_divide(F.sum("value").over(window) - col("value"), other_count)
