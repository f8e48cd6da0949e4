"""Streaming aggregations. State is kept without a watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from panelspark.functions.dates import utc_date
from panelspark.operators.columns import alias_columns
from panelspark.operators.metrics import confusion_counts, predicted_label
from panelspark.plans.districts.panel import get_latest_reports, rejection_reason
from panelspark.plans.preparation.weather import build_monthly_weather
from panelspark.plans.scores.reports import is_scored
from panelspark.sources.quarantine import filter_invalid_rows
from panelspark.sources.tables import read_aliases, read_stream
from panelspark.sources.workspace import resolve_output_folder
from panelspark.streaming.runner import build_quarantine_writer, upsert_aggregate
from panelspark.study import DISTRICT_MONTH, PROVINCE_MONTH


def stream_monthly_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the monthly weather table from the stream of weekly readings."""
    readings_df = read_stream(spark, data_dir, "weather_weeks", files_per_batch)
    ingestion_aggs = {"readings": count("*"), "last_received_at": F.max("received_at")}
    monthly_df = build_monthly_weather(readings_df, ingestion_aggs)
    output_root = resolve_output_folder(spark, output_dir)
    return upsert_aggregate(
        monthly_df, output_root, "current_monthly_weather", PROVINCE_MONTH
    )


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest report per district and month, handling late and resubmitted reports."""
    output_root = resolve_output_folder(spark, output_dir)
    aliases = read_aliases(spark, data_dir)
    reports_df = read_stream(spark, data_dir, "dose_reports", files_per_batch)
    invalid_df = filter_invalid_rows(reports_df, rejection_reason(aliases))
    return upsert_aggregate(
        get_latest_reports(reports_df, aliases),
        output_root,
        "latest_reports",
        DISTRICT_MONTH,
        build_quarantine_writer(invalid_df, output_root, "unusable_reports"),
    )


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each run's confusion counts and mean score per UTC day as scores are logged."""
    key_cols = ["run_name", "scored_on"]
    scores_df = read_stream(spark, data_dir, "score_log", files_per_batch).withColumns(
        {
            "scored_on": utc_date(col("scored_at")),
            "actual": when(is_scored(), col("actual")),
            "proba": when(is_scored(), col("proba")),
        }
    )
    daily_df = scores_df.groupBy(*key_cols).agg(
        count_if(col("actual").isNull()).alias("skipped"),
        *alias_columns(confusion_counts(predicted_label())),
        avg((col("actual") == predicted_label()).cast("int")).alias("accuracy"),
        avg("proba").alias("mean_proba"),
    )
    return upsert_aggregate(
        daily_df, resolve_output_folder(spark, output_dir), "daily_scores", key_cols
    )
