"""District recovery times after completion drops, and gaps in monthly reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, count, struct

from panelspark.functions.dates import month_index, month_start
from panelspark.operators.calendar import by_month
from panelspark.plans.districts.panel import read_panel_and_storms, with_exposure
from panelspark.study import DISTRICT_MONTH


def compute_recovery_times(panel: DataFrame) -> DataFrame:
    """Return one row per drop, with the months until the rate recovers to its pre-drop level."""
    monthly_rate = struct(
        month_index().alias("at"), col("completion_rate").alias("rate")
    )
    history = collect_list(monthly_rate).over(Window.partitionBy("district_id"))
    recovered_months = F.filter(
        "history",
        lambda entry: (entry["at"] > col("now"))
        & (entry["rate"] >= col("rate_before")),
    )
    months_to_recover = array_min(recovered_months["at"]) - col("now")
    drops = panel.withColumns({"history": history, "now": month_index()}).filter(
        "drop_flag = 1"
    )
    return drops.select(
        *DISTRICT_MONTH,
        "province",
        "rate_before",
        "completion_rate",
        months_to_recover.cast("int").alias("months_to_recover"),
    )


def find_gap_months(panel: DataFrame) -> DataFrame:
    """Return unreported months between two reports; consecutive months share a ``gap`` ID."""
    cumulative_reports = F.sum("reported").over(by_month("district_id"))
    total_reports = F.sum("reported").over(Window.partitionBy("district_id"))
    counts_df = panel.withColumns({"gap": cumulative_reports, "reports": total_reports})
    gap_months = counts_df.filter("reported = 0 AND gap > 0 AND gap < reports")
    return gap_months.select(*DISTRICT_MONTH, "province", "gap")


def drop_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each district's completion rate takes to recover after a drop."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    return with_exposure(compute_recovery_times(panel), storms)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's runs of unreported months, and count the cyclone-exposed months in each."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    first_day = month_start(col("year"), col("month"))
    return (
        with_exposure(find_gap_months(panel), storms)
        .groupBy("district_id", "province", "gap")
        .agg(
            F.min(first_day).alias("first_month"),
            F.max(first_day).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("cyclone_exposure").cast("int").alias("exposed_months"),
        )
        .select(
            "district_id",
            "first_month",
            "last_month",
            "province",
            "months",
            "exposed_months",
        )
    )
