"""Completion rates with calendar-month lags, on a dense, deduplicated district-month panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from panelspark.functions.flags import decrease_flag, to_flag
from panelspark.functions.names import Aliases, canonicalize_name
from panelspark.functions.numbers import positive_ratio
from panelspark.operators.balance import estimate_partition_count
from panelspark.operators.calendar import by_month, complete_calendar, flag_events
from panelspark.operators.columns import alias_columns, require_columns
from panelspark.operators.latest import latest_per_key
from panelspark.plans.preparation.cyclones import read_storms
from panelspark.plans.preparation.doses import (
    DOSE_COUNT_COLUMNS,
    build_dose_panel,
    normalize_reports,
    report_fault,
)
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.sources.tables import read_aliases, read_table
from panelspark.study import (
    DISTRICT_MONTH,
    DOSE_INTERVAL,
    DROP_PCT,
    LABEL,
    PROVINCE_MONTH,
    STUDY_PERIOD,
)

_RECENCY_COLUMNS = ("received_at", "report_id")
# A sketch of 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond.
_SKETCH_SIZE_LOG2 = 14


def filter_valid_reports(
    reports: DataFrame, aliases: Aliases, keep: Sequence[str] = ()
) -> DataFrame:
    """Return reports with a district, a canonical province and a month in the study period."""
    require_columns(reports, ["district_id", *_RECENCY_COLUMNS], "dose reports")
    in_study = col("district_id").isNotNull() & STUDY_PERIOD.covers(col("year"))
    valid_df = with_canonical_province(
        normalize_reports(reports).filter(in_study), aliases
    )
    return valid_df.select(
        *DISTRICT_MONTH,
        "province",
        "report_id",
        *DOSE_COUNT_COLUMNS,
        "received_at",
        *keep
    )


def rejection_reason(aliases: Aliases) -> Column:
    """Return the reason ``filter_valid_reports`` rejects a raw report, or null if it is valid."""
    return coalesce(
        report_fault(canonicalize_name(col("province"), aliases)),
        when(col("district_id").isNull(), "district"),
        when(~STUDY_PERIOD.covers(col("year")), "outside_study"),
    )


def get_latest_reports(reports: DataFrame, aliases: Aliases) -> DataFrame:
    """Return the latest valid report for each district and month. Also supports streaming input."""
    return latest_per_key(
        filter_valid_reports(reports, aliases), DISTRICT_MONTH, _RECENCY_COLUMNS
    )


def with_completion(calendar: DataFrame, entity_col: str) -> DataFrame:
    """Add the completion rate, previous rate, relative change and drop flag to a monthly calendar."""
    window = by_month(entity_col)
    rate_change = positive_ratio(col("completion_rate"), col("rate_before")) - 1
    return (
        calendar.withColumn("rota1_lag2", lag("rota1", DOSE_INTERVAL).over(window))
        .withColumn("completion_rate", positive_ratio(col("rota2"), col("rota1_lag2")))
        .withColumn("rate_before", lag("completion_rate").over(window))
        .withColumn("rate_change", rate_change)
        .withColumn("drop_flag", decrease_flag(col("rate_change"), DROP_PCT))
    )


def build_district_panel(latest_reports: DataFrame) -> DataFrame:
    """Expand ``get_latest_reports`` output to every study month per district, and add completion.

    Each district is assigned the province of its latest report. Missing values are not zero-filled.
    """
    province = max_by("province", struct(*_RECENCY_COLUMNS))
    calendar = complete_calendar(
        latest_reports, ["district_id"], STUDY_PERIOD, {"province": province}
    )
    reported = to_flag(col("report_id").isNotNull()).alias("reported")
    district_months = calendar.select(
        *DISTRICT_MONTH, "province", reported, "report_id", *DOSE_COUNT_COLUMNS
    )
    return with_completion(district_months, "district_id")


def read_district_panel(
    spark: SparkSession, data_dir: str, aliases: Aliases
) -> DataFrame:
    """Read the raw dose reports and build the district panel."""
    reports = read_table(spark, data_dir, "dose_reports")
    latest_reports = get_latest_reports(reports, aliases)
    return build_district_panel(
        latest_reports.repartition(estimate_partition_count(reports), "district_id")
    )


def read_panel_and_storms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the district panel and the storm records mapped to province-months."""
    aliases = read_aliases(spark, data_dir)
    return read_district_panel(spark, data_dir, aliases), read_storms(
        spark, data_dir, aliases
    )


def with_exposure(df: DataFrame, storms: DataFrame) -> DataFrame:
    """Add a ``cyclone_exposure`` flag for whether a storm hit the row's province in that month."""
    flagged_df = flag_events(df, storms, ["province"], {"cyclone_exposure": 0})
    return flagged_df.select(*df.columns, "cyclone_exposure")


def district_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rates and drops per district, with one report per calendar month."""
    return read_district_panel(spark, data_dir, read_aliases(spark, data_dir)).drop(
        "rate_before"
    )


def province_month_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate districts to province-months, and compute completion, drops and cyclone exposure."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    province_totals = panel.groupBy(*PROVINCE_MONTH).agg(
        F.sum("reported").alias("districts_reporting"),
        *(F.sum(dose).alias(dose) for dose in DOSE_COUNT_COLUMNS)
    )
    completion = with_completion(province_totals, "province").drop(
        "rota1_lag2", "rate_before"
    )
    return with_exposure(completion, storms)


def annual_completion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completion and drops by province and year; totals have province ``""`` or year 0."""
    panel = read_district_panel(spark, data_dir, read_aliases(spark, data_dir))
    aggs = {
        "district_months": count("*"),
        "districts": lit(1),
        "drops": F.sum("drop_flag"),
        "doses_due": F.sum("rota1_lag2"),
        "doses_given": F.sum("rota2"),
    }
    # Each district belongs to one province, so aggregating by district first avoids a distinct count.
    district_totals = (
        panel.filter(col("completion_rate").isNotNull())
        .withColumn("year", explode(array("year", lit(0))))
        .groupBy("district_id", "province", "year")
        .agg(*alias_columns(aggs))
    )
    return (
        district_totals.withColumn("province", explode(array("province", lit(""))))
        .groupBy("province", "year")
        .agg(*(F.sum(name).alias(name) for name in aggs))
        .withColumn("completion_rate", try_divide("doses_given", "doses_due"))
    )


def worst_district_drops(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List each month's steepest district drops, with cyclone exposure, for follow-up."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    # Spark keeps only each task's top rows per month before it shuffles for this window.
    rank_window = Window.partitionBy("year", "month").orderBy(
        "rate_change", "district_id"
    )
    ranked = panel.filter("drop_flag = 1").select(
        "year",
        "month",
        row_number().over(rank_window).alias("position"),
        "district_id",
        "province",
        "completion_rate",
        "rate_change",
    )
    return with_exposure(ranked.filter(col("position") <= top), storms)


def lag_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-province agreement between drop labels from row lags and calendar-month lags."""
    panel = read_district_panel(spark, data_dir, read_aliases(spark, data_dir))
    row_labels = build_dose_panel(read_table(spark, data_dir, "dose_reports"))
    is_row_drop = col(LABEL) == 1
    is_month_drop = col("drop_flag") == 1
    return (
        panel.join(row_labels.select("report_id", LABEL), "report_id")
        .groupBy("province")
        .agg(
            count("*").alias("reports"),
            count_if(is_row_drop & is_month_drop).alias("both_drop"),
            count_if(is_row_drop & ~is_month_drop).alias("row_only"),
            count_if(~is_row_drop & is_month_drop).alias("month_only"),
            count_if(~is_row_drop & ~is_month_drop).alias("neither"),
        )
        .withColumn("agreement", (col("both_drop") + col("neither")) / col("reports"))
    )


def approx_reporting_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many districts and provinces report per month, per year (month 0) and overall.

    A single scan builds monthly theta sketches, which are merged for the totals. A theta sketch
    depends only on the set of values, so duplicates and arrival order do not affect the estimates.
    """
    reports = normalize_reports(read_table(spark, data_dir, "dose_reports")).withColumn(
        "province", canonicalize_name(col("province"), read_aliases(spark, data_dir))
    )
    distinct_cols = {"districts": "district_id", "provinces": "province"}
    sketches = {
        name: theta_sketch_agg(c, _SKETCH_SIZE_LOG2)
        for name, c in distinct_cols.items()
    }
    estimates = {
        name: theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2))
        for name in distinct_cols
    }
    return (
        reports.groupBy("year", "month")
        .agg(count("*").alias("reports"), *alias_columns(sketches))
        .rollup("year", "month")
        .agg(F.sum("reports").alias("reports"), *alias_columns(estimates))
        .fillna(0)
    )
