"""Aggregate weekly weather readings by province and month."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, try_divide

from panelspark.functions.dates import is_valid_week, is_valid_year, week_monday
from panelspark.functions.flags import any_null_flag
from panelspark.functions.names import Aliases, lower_strip
from panelspark.functions.numbers import finite, midpoint
from panelspark.operators.columns import alias_columns, require_columns
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.sources.csv_files import store_csv
from panelspark.sources.quarantine import invalid_key_reason
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import resolve_output_folder
from panelspark.study import PROVINCE_MONTH, WEATHER_MEASURES

READING_COLUMNS = ("province", "year", "week", "tmin", "tmax", "tp", "rh")


def reading_fault(province: Column) -> Column:
    """Return the reason a reading's year, week or ``province`` is invalid."""
    return invalid_key_reason(col("year"), is_valid_week(col("week")), province)


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a province and valid week; derive year and month from its ``monday``."""
    require_columns(readings, READING_COLUMNS, "weather readings")
    year, week = col("year"), col("week")
    return (
        readings.filter(
            col("province").isNotNull() & is_valid_year(year) & is_valid_week(week)
        )
        .withColumn("monday", week_monday(year.cast("int"), week.cast("int")))
        .withColumns({"year": F.year("monday"), "month": month("monday")})
    )


def build_monthly_weather(
    readings: DataFrame, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute total rainfall and mean temperature and humidity per province and month.

    Province names are only lower-cased and trimmed. Each week is assigned entirely to the month of
    its Monday. ``extra`` specifies additional aggregates. Also supports streaming DataFrames.
    """
    extra = extra or {}
    normalized_df = normalize_readings(readings).withColumn(
        "province", lower_strip(col("province"))
    )
    return _measures_from_totals(
        normalized_df.groupBy(*PROVINCE_MONTH).agg(
            *alias_columns(_sum_and_count_aggregates()), *alias_columns(extra)
        ),
        extra,
    )


def aggregate_monthly_weather(readings: DataFrame, aliases: Aliases) -> DataFrame:
    """Aggregate monthly weather by canonical province, combining all spellings of a name.

    Readings are pre-aggregated by raw spelling, so each name is canonicalized once per month.
    """
    aggregates = _sum_and_count_aggregates()
    partial_df = (
        normalize_readings(readings)
        .groupBy(*PROVINCE_MONTH)
        .agg(*alias_columns(aggregates))
    )
    grouped = with_canonical_province(partial_df, aliases).groupBy(*PROVINCE_MONTH)
    return _measures_from_totals(
        grouped.agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def read_canonical_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings and aggregate them by canonical province and month."""
    readings = read_table(spark, data_dir, "weather_weeks")
    return aggregate_monthly_weather(readings, read_aliases(spark, data_dir))


def monthly_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the weekly readings by province-month and write the result as CSV."""
    folder = resolve_output_folder(spark, output_dir)
    monthly_df = build_monthly_weather(
        read_table(spark, data_dir, "weather_weeks", folder)
    )
    return store_csv(monthly_df, f"{folder}/monthly_weather.csv")


def _sum_and_count_aggregates() -> dict[str, Column]:
    """Return sum and count aggregates over each measure's finite values."""
    tmin, tmax, tp, rh = (finite(col(name)) for name in ("tmin", "tmax", "tp", "rh"))
    measures = {"tp": tp, "temperature_avg": midpoint(tmin, tmax), "rh": rh}
    sums = {name: F.sum(value) for name, value in measures.items()}
    return sums | {f"{name}_count": count(value) for name, value in measures.items()}


def _measures_from_totals(totals_df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    means = {
        name: try_divide(name, f"{name}_count") for name in ("temperature_avg", "rh")
    }
    monthly_df = totals_df.withColumns(means).fillna(0.0, "tp")
    missing_flag = any_null_flag(WEATHER_MEASURES).alias("weather_data_missing")
    return monthly_df.select(*PROVINCE_MONTH, *WEATHER_MEASURES, missing_flag, *extra)
