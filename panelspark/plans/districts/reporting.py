"""Data quality checks for district reports: outlier counts and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    last_day,
    median,
    struct,
)

from panelspark.functions.dates import month_start, utc_date
from panelspark.functions.numbers import percent, positive_ratio
from panelspark.operators.statistics import exact_median
from panelspark.plans.districts.panel import (
    get_latest_reports,
    filter_valid_reports,
    with_exposure,
)
from panelspark.plans.preparation.cyclones import read_storms
from panelspark.plans.preparation.doses import DOSE_COUNT_COLUMNS
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import materialize
from panelspark.study import DISTRICT_MONTH


def dose_outliers(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """List dose counts that are at least ``factor`` times their district's median, for review.

    An extra digit in either dose count causes a false drop in a later completion rate. Only the
    latest report for each month is checked, so superseded counts are not listed.
    """
    reports = read_table(spark, data_dir, "dose_reports")
    dose_counts = get_latest_reports(reports, read_aliases(spark, data_dir)).unpivot(
        [*DISTRICT_MONTH, "province", "report_id"],
        list(DOSE_COUNT_COLUMNS),
        "dose",
        "doses",
    )
    median_doses = median("doses").over(Window.partitionBy("district_id", "dose"))
    return (
        dose_counts.withColumn("usual_doses", median_doses)
        .withColumn("ratio", positive_ratio(col("doses"), col("usual_doses")))
        .filter(col("ratio") >= factor)
    )


def report_delays(
    spark: SparkSession, data_dir: str, late_after_days: int = 30
) -> DataFrame:
    """Summarize the arrival delay of first reports by year and cyclone exposure.

    Delay is the number of days from month end to the UTC arrival date. If cyclones delay reports,
    recent exposed months will look underreported until the late data arrives.
    """
    aliases = read_aliases(spark, data_dir)
    first_reports = (
        filter_valid_reports(read_table(spark, data_dir, "dose_reports"), aliases)
        .groupBy(*DISTRICT_MONTH)
        .agg(F.min(struct("received_at", "report_id", "province")).alias("first"))
        .select("year", "month", "first.province", "first.received_at")
    )
    month_end = last_day(month_start(col("year"), col("month")))
    delay_days = date_diff(utc_date(col("received_at")), month_end).alias("days")
    group_cols = ["year", "cyclone_exposure"]
    flagged_df = with_exposure(first_reports, read_storms(spark, data_dir, aliases))
    delays = materialize(flagged_df.select(*group_cols, delay_days), "report_delays")
    summary = delays.groupBy(*group_cols).agg(
        count("*").alias("reports"),
        percent(count_if(col("days") > late_after_days), count("*")).alias("late_pct"),
        avg("days").alias("mean_days"),
    )
    return summary.join(
        exact_median(delays, group_cols, "days", "median_days"), group_cols
    )
