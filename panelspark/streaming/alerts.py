"""Completion rate drop alerts, which late or restated reports can raise, update or retract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.operators.calendar import shift_months
from panelspark.plans.districts.panel import build_district_panel, get_latest_reports
from panelspark.sources.keyed_table import BucketSpec, KeyedTable
from panelspark.sources.tables import read_aliases, read_stream
from panelspark.sources.workspace import materialize, resolve_output_folder
from panelspark.streaming.runner import run_available_now, build_foreach_batch_writer
from panelspark.study import DISTRICT_MONTH, DOSE_INTERVAL

# An alert uses the previous month's rate, which depends on first doses this many months back.
_ALERT_WINDOW_MONTHS = DOSE_INTERVAL + 1


def compute_drop_alerts(latest_reports_df: DataFrame) -> DataFrame:
    """Return the district-months whose completion rate dropped, given the latest reports."""
    drops_df = build_district_panel(latest_reports_df).filter(col("drop_flag") == 1)
    rate_cols = ["rate_before", "completion_rate", "rate_change"]
    return drops_df.select(*DISTRICT_MONTH, "report_id", *rate_cols)


def stream_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = 1,
) -> DataFrame:
    """Raise and retract district completion rate drop alerts as reports arrive in any order.

    The stream selects the latest report per district and month. Each changed report triggers a
    recomputation of the alerts for its month and the following three. Tables are partitioned by
    month and split into ``buckets`` buckets by district, so a batch reads only nearby months.
    """
    output_root = resolve_output_folder(spark, output_dir)
    reports_df = read_stream(spark, data_dir, "dose_reports", files_per_batch)
    latest_df = get_latest_reports(reports_df, read_aliases(spark, data_dir))
    bucket_spec = BucketSpec(["district_id"], buckets, by_month=True)
    reports_path = f"{output_root}/alert_reports"
    reports_table = KeyedTable(
        spark, reports_path, DISTRICT_MONTH, latest_df.schema, bucket_spec
    )
    alert_schema = compute_drop_alerts(reports_table.read(before=0)).schema
    alerts_table = KeyedTable(
        spark, f"{output_root}/drop_alerts", DISTRICT_MONTH, alert_schema, bucket_spec
    )

    def update_alerts(changed_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(changed_df, "changed_reports")
        reports_table.upsert(changed_df, version=batch_id)
        affected_keys = _expand_district_months(
            changed_df, range(_ALERT_WINDOW_MONTHS + 1)
        )
        lookup_keys = _expand_district_months(
            changed_df, range(-_ALERT_WINDOW_MONTHS, _ALERT_WINDOW_MONTHS + 1)
        )
        history_df = reports_table.read(near=lookup_keys).join(
            lookup_keys, list(DISTRICT_MONTH), "left_semi"
        )
        active_alerts_df = compute_drop_alerts(history_df).join(
            affected_keys, list(DISTRICT_MONTH), "left_semi"
        )
        alerts_table.upsert(
            active_alerts_df, removed=affected_keys.distinct(), version=batch_id
        )

    run_available_now(
        build_foreach_batch_writer(latest_df, output_root, "drop_alerts", update_alerts)
    )
    return alerts_table.read()


def _expand_district_months(reports_df: DataFrame, offsets: range) -> DataFrame:
    return shift_months(reports_df.select(*DISTRICT_MONTH), offsets, "offset").drop(
        "offset"
    )
