"""Join doses, weather and cyclones onto a province-month calendar."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode_outer,
    repeat,
    struct,
    substring,
    when,
)

from panelspark.functions.flags import to_flag
from panelspark.functions.names import Aliases
from panelspark.operators.balance import sort_partition_settings
from panelspark.operators.calendar import Period, by_month
from panelspark.operators.columns import (
    reorder_columns,
    alias_columns,
    require_columns,
    union_all,
)
from panelspark.operators.series import Series
from panelspark.plans.preparation.coverage import build_source_calendar
from panelspark.plans.preparation.cyclones import read_storms
from panelspark.plans.preparation.doses import (
    DOSE_PANEL_VALUE_COLUMNS,
    REPORT_KEY,
    build_dose_panel,
)
from panelspark.plans.preparation.handover import should_use_stage_csv, read_stage_csv
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.plans.preparation.weather import build_monthly_weather
from panelspark.sources.csv_files import store_csv, write_csv
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import materialize, resolve_output_folder
from panelspark.study import (
    CYCLONE_FEATURES,
    CYCLONE_LAGS,
    LABEL,
    PANEL_KEY,
    PROVINCE_MONTH,
    STUDY_PERIOD,
    WEATHER_MEASURES,
)

logger = logging.getLogger(__name__)

WEATHER_VALUE_COLUMNS = (*WEATHER_MEASURES, "weather_data_missing")
# Maps each input stage of the merge to its raw table and the transformation that builds it.
_UPSTREAM_STAGES = {
    "dose_panel": ("dose_reports", build_dose_panel),
    "monthly_weather": ("weather_weeks", build_monthly_weather),
}
_CALENDAR_SETTINGS = {
    # The calendar's windows already need a sort, which sort-based list aggregation can share.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # A task has more months than fit in the first-level hash map, so most lookups would miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def merge_sources(
    doses: DataFrame,
    weather: DataFrame,
    storms: DataFrame,
    aliases: Aliases,
    period: Period = STUDY_PERIOD,
    report_key: Sequence[str] = REPORT_KEY,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join a dose panel, monthly weather and normalized storms onto the calendar.

    Each month yields the cross product of its dose and weather rows, or one row if it has neither.
    Rows whose province spellings only match after canonicalization are not aggregated. ``seq`` is
    the row number within a month, and cyclone lags are row offsets in that order. Extra columns
    pass through; on a name collision, the weather column is prefixed with ``weather_``. The
    intermediate calendar is materialized using the optional SQL ``settings``.
    """
    require_columns(doses, [*PROVINCE_MONTH, *report_key], "dose panel")
    require_columns(
        weather, [*PROVINCE_MONTH, *WEATHER_VALUE_COLUMNS], "monthly weather"
    )
    require_columns(storms, PROVINCE_MONTH, "cyclone months")
    collisions = (
        set(doses.columns).intersection(weather.columns).difference(PROVINCE_MONTH)
    )
    weather = weather.withColumnsRenamed(
        {name: f"weather_{name}" for name in collisions}
    )
    context = _build_month_context(
        doses, weather, storms, aliases, period, settings or {}
    )
    reports = with_canonical_province(doses.filter(period.covers(col("year"))), aliases)
    row_counts = context.filter("weather_place = 1").withColumnRenamed(
        "dose_rows", "rows"
    )
    month_series = Series.of(reports, PROVINCE_MONTH, report_key, row_counts)
    # Number skewed months in slices, and replicate the month's context to each slice for the join.
    reported_df = month_series.total_in_slices(reports, "seq", lit(1)).join(
        month_series.copy_to_slices(context.filter("dose_rows > 0")),
        month_series.partition,
        "left",
    )
    unreported_df = context.filter("dose_rows = 0").withColumn("seq", lit(1))
    seq = (col("seq") - 1) * greatest("weather_rows", lit(1)) + col("weather_place")
    panel = union_all([reported_df, unreported_df]).withColumn("seq", seq)
    merged_df = panel.withColumns(
        {f"cyclone_lag{lag}": _exposure_lag(lag) for lag in CYCLONE_LAGS}
    )
    return reorder_columns(
        merged_df.drop(
            "_slice", "dose_rows", "weather_rows", "weather_place", "exposure_before"
        ),
        [
            *PANEL_KEY,
            *report_key,
            *DOSE_PANEL_VALUE_COLUMNS,
            *WEATHER_VALUE_COLUMNS,
            *CYCLONE_FEATURES,
        ],
    )


def profile_panel(merged_df: DataFrame) -> DataFrame:
    """Count rows, labels and exposures per province, plus a total row with province ``""``."""
    counts = {
        "row_count": count("*"),
        "labelled_rows": count(LABEL),
        "drop_rows": count_if(col(LABEL) == 1),
        "exposed_rows": count_if(col("cyclone_exposure") == 1),
        "lag1_rows": count_if(col("cyclone_lag1") == 1),
    }
    counts_df = merged_df.groupBy("province").agg(
        lit(1).alias("provinces"), *alias_columns(counts)
    )
    totals = {name: coalesce(F.sum(name), lit(0)) for name in ("provinces", *counts)}
    return counts_df.unionByName(
        counts_df.agg(lit("").alias("province"), *alias_columns(totals))
    )


def read_merged_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Merge the raw tables into a materialized panel, optionally pruned to key and ``columns``."""
    aliases = read_aliases(spark, data_dir)
    reports = read_table(spark, data_dir, "dose_reports")
    settings = sort_partition_settings(reports)
    merged_df = merge_sources(
        build_dose_panel(reports),
        build_monthly_weather(read_table(spark, data_dir, "weather_weeks")),
        read_storms(spark, data_dir, aliases),
        aliases,
        settings=settings,
    )
    selected_df = merged_df.select(*PANEL_KEY, *columns) if columns else merged_df
    return materialize(selected_df, "merged_panel", settings)


def merge_stage(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build the merged panel from the dose panel and monthly weather CSVs in the output folder.

    The only raw tables read are the storm list and the aliases.
    """
    doses, weather = (
        read_stage_csv(spark, output_dir, stage) for stage in _UPSTREAM_STAGES
    )
    return _store_merged(doses, weather, data_dir, output_dir)


def merged_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join doses, weather and cyclones onto the calendar; write the panel and its profile as CSV.

    Existing dose panel and monthly weather CSVs in the output folder are reused.
    """
    folder = resolve_output_folder(spark, output_dir)

    def read_or_build_stage(stage: str) -> DataFrame:
        if should_use_stage_csv(spark, folder, stage):
            return read_stage_csv(spark, folder, stage)
        table_name, transform = _UPSTREAM_STAGES[stage]
        raw_df = read_table(spark, data_dir, table_name, folder)
        return materialize(transform(raw_df), stage, sort_partition_settings(raw_df))

    doses, weather = map(read_or_build_stage, _UPSTREAM_STAGES)
    return _store_merged(doses, weather, data_dir, folder)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merged panel's rows, labels, drops and exposed rows, by province and in total."""
    columns = [LABEL, "cyclone_exposure", "cyclone_lag1"]
    return profile_panel(read_merged_panel(spark, data_dir, columns))


def _store_merged(
    doses: DataFrame, weather: DataFrame, data_dir: str, folder: str
) -> DataFrame:
    aliases = read_aliases(doses.sparkSession, data_dir)
    storms = read_storms(doses.sparkSession, data_dir, aliases)
    settings = sort_partition_settings(doses)
    merged_df = merge_sources(doses, weather, storms, aliases, settings=settings)
    merged_df = materialize(merged_df, "merged_panel", settings)
    write_csv(merged_df, f"{folder}/merged_panel.csv", merged_df.count())
    _log_profile(merged_df, f"{folder}/merged_panel_profile.csv")
    return merged_df


def _build_month_context(
    doses: DataFrame,
    weather: DataFrame,
    storms: DataFrame,
    aliases: Aliases,
    period: Period,
    settings: Mapping[str, str],
) -> DataFrame:
    """Materialize the calendar with weather and cyclone exposure, ready to join to dose reports.

    Each month's weather rows, one per province spelling, are collected in the same aggregation as
    its row counts, so they are computed only once.
    """
    value_cols = [
        f"`{name.replace('`', '``')}`" for name in weather.drop(*PROVINCE_MONTH).columns
    ]
    record = struct(
        col("province").alias("spelling"), struct(*value_cols).alias("values")
    )

    def compare_spellings(left: Column, right: Column) -> Column:
        return to_flag(left.spelling > right.spelling) - to_flag(
            left.spelling < right.spelling
        )

    calendar = build_source_calendar(
        doses, weather, storms, aliases, period, weather_list=record
    )
    calendar = calendar.withColumn("exposure_before", _encode_prior_exposure())
    columns = [
        *PROVINCE_MONTH,
        "dose_rows",
        "weather_rows",
        "cyclone_exposure",
        "exposure_before",
    ]
    exploded = calendar.select(
        *columns, posexplode_outer(array_sort("weather_list", compare_spellings))
    )
    position = coalesce(col("pos") + 1, lit(1)).alias("weather_place")
    context = exploded.select(*columns, "col.values.*", position)
    return materialize(context, "month_context", {**settings, **_CALENDAR_SETTINGS})


def _encode_prior_exposure() -> Column:
    """Encode the exposure of the merged rows preceding a month as digits, most recent first.

    All rows in a month have the same exposure, so row lags can be derived from the calendar and
    ``seq`` without a window over every row of a province.
    """
    max_lag = max(CYCLONE_LAGS)
    window = by_month("province")
    digit_count = least("merged_rows", lit(max_lag)).cast("int")
    digits = repeat(col("cyclone_exposure").cast("string"), digit_count)
    lagged_digits = (
        F.lag(digits, offset, "0").over(window) for offset in range(1, max_lag + 1)
    )
    return substring(concat(*lagged_digits), 1, max_lag)


def _exposure_lag(lag: int) -> Column:
    """Return the exposure ``lag`` rows earlier, from the current month or ``exposure_before``."""
    prior_offset = lag - col("seq") + 1
    prior_exposure = substring("exposure_before", prior_offset.cast("int"), 1).cast(
        "int"
    )
    return when(prior_offset > 0, prior_exposure).otherwise(col("cyclone_exposure"))


def _log_profile(merged_df: DataFrame, path: str) -> None:
    total_row = (
        store_csv(profile_panel(merged_df), path).filter(col("province") == "").first()
    )
    logger.info(
        "merged %d provinces (listed in %s): %d rows, %d exposed, %d exposed one row earlier",
        total_row.provinces,
        path,
        total_row.row_count,
        total_row.exposed_rows,
        total_row.lag1_rows,
    )
