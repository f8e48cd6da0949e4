"""Build the study's province-month calendar and report each source's coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
)

from panelspark.functions.flags import to_flag
from panelspark.functions.names import Aliases
from panelspark.operators.calendar import Period, complete_calendar
from panelspark.operators.columns import alias_columns, union_all
from panelspark.plans.preparation.cyclones import read_storms
from panelspark.plans.preparation.doses import normalize_reports
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.plans.preparation.weather import build_monthly_weather
from panelspark.sources.tables import read_aliases, read_table
from panelspark.study import PROVINCE_MONTH, STUDY_PERIOD

_SOURCE_COUNT_COLUMNS = ("dose_rows", "weather_rows", "cyclone_rows")


def build_source_calendar(
    doses: DataFrame,
    weather: DataFrame,
    storms: DataFrame,
    aliases: Aliases,
    period: Period,
    **collect_columns: Column,
) -> DataFrame:
    """Return one row per canonical province and month, with the row count from each source.

    ``merged_rows`` is the number of rows that joining the sources produces for the province-month.
    A province from any source is included, even if all its rows fall outside ``period``.
    ``storms`` must already have canonical province names. Each weather column in
    ``collect_columns`` is collected into an unordered array of the month's values.
    """
    raw_counts = union_all(
        [
            doses.groupBy(*PROVINCE_MONTH).agg(count("*").alias("dose_rows")),
            weather.select(
                *PROVINCE_MONTH,
                lit(1).alias("weather_rows"),
                *alias_columns(collect_columns),
            ),
        ]
    )
    storm_counts = storms.select(*PROVINCE_MONTH, lit(1).alias("cyclone_rows"))
    list_aggregates = {name: collect_list(name) for name in collect_columns}
    counts = (
        union_all([with_canonical_province(raw_counts, aliases), storm_counts])
        # Partition by province so the aggregation and the calendar's windows share one shuffle.
        .repartition("province")
        .groupBy(*PROVINCE_MONTH)
        .agg(
            *(F.sum(name).alias(name) for name in _SOURCE_COUNT_COLUMNS),
            *alias_columns(list_aggregates),
        )
    )
    calendar = complete_calendar(counts, ["province"], period).fillna(
        0, list(_SOURCE_COUNT_COLUMNS)
    )
    return calendar.withColumns(
        {
            "merged_rows": greatest("dose_rows", lit(1))
            * greatest("weather_rows", lit(1)),
            "cyclone_exposure": to_flag(col("cyclone_rows") > 0),
        }
    )


def read_calendar(spark: SparkSession, data_dir: str, aliases: Aliases) -> DataFrame:
    """Build the calendar from the raw tables, with each source's row count per province-month."""
    return build_source_calendar(
        normalize_reports(read_table(spark, data_dir, "dose_reports")),
        build_monthly_weather(read_table(spark, data_dir, "weather_weeks")),
        read_storms(spark, data_dir, aliases),
        aliases,
        STUDY_PERIOD,
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage and the expected merged row count for each province-month."""
    aliases = read_aliases(spark, data_dir)
    reports = normalize_reports(read_table(spark, data_dir, "dose_reports"))
    district_counts = (
        with_canonical_province(
            reports.filter(STUDY_PERIOD.covers(col("year"))), aliases
        )
        .groupBy(*PROVINCE_MONTH)
        .agg(count_distinct("district_id").alias("districts"))
    )
    calendar = read_calendar(spark, data_dir, aliases).join(
        district_counts, list(PROVINCE_MONTH), "left"
    )
    return calendar.select(
        *PROVINCE_MONTH,
        "dose_rows",
        coalesce("districts", lit(0)).alias("districts"),
        "weather_rows",
        "cyclone_rows",
        "merged_rows",
    )
