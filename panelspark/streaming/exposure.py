"""Join the report and storm notice streams, where either side may arrive years after the other.

An unbounded stream-stream join would hold every report in the state store and could not split a
skewed province key. Instead, both sides are persisted as tables, and each batch joins the new rows
on one side with the same and adjacent months of the other. A month may have several buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from panelspark.functions.flags import any_null_flag
from panelspark.operators.calendar import flag_events, shift_months
from panelspark.operators.columns import union_all
from panelspark.plans.preparation.cyclones import normalize_storms
from panelspark.plans.preparation.doses import (
    DOSE_COUNT_COLUMNS,
    REPORT_KEY,
    normalize_reports,
)
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.sources.keyed_table import BucketSpec, KeyedTable
from panelspark.sources.tables import read_aliases, read_stream
from panelspark.sources.workspace import materialize, resolve_output_folder
from panelspark.streaming.runner import run_available_now, build_foreach_batch_writer
from panelspark.study import PROVINCE_MONTH

_EXPOSURE_LAGS = {"cyclone_exposure": 0, "cyclone_lag1": 1}


def get_exposed_reports(reports_df: DataFrame, storms_df: DataFrame) -> DataFrame:
    """Return the reports whose province was hit by a storm in the same or the previous month."""
    exposed_df = flag_events(
        reports_df, storms_df, ["province"], _EXPOSURE_LAGS
    ).filter(greatest(*_EXPOSURE_LAGS) == 1)
    return exposed_df.select(
        "report_id", *PROVINCE_MONTH, *_EXPOSURE_LAGS, "rota_data_missing"
    )


def stream_exposed_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = 1,
) -> DataFrame:
    """Upsert reports for a cyclone month or the month after, as reports and notices arrive."""
    output_root = resolve_output_folder(spark, output_dir)
    aliases = read_aliases(spark, data_dir)
    normalized_df = normalize_reports(
        read_stream(spark, data_dir, "dose_reports", files_per_batch)
    )
    report_stream = with_canonical_province(normalized_df, aliases).select(
        "report_id",
        *PROVINCE_MONTH,
        any_null_flag(DOSE_COUNT_COLUMNS).alias("rota_data_missing"),
    )
    notices_df = read_stream(spark, data_dir, "cyclone_events", files_per_batch)
    storm_stream = normalize_storms(notices_df, aliases).select(*PROVINCE_MONTH)

    def build_table(
        name: str, extra_key_cols: Sequence[str], df: DataFrame
    ) -> KeyedTable:
        bucket_spec = BucketSpec(["province"], buckets, by_month=True)
        return KeyedTable(
            spark,
            f"{output_root}/{name}",
            [*PROVINCE_MONTH, *extra_key_cols],
            df.schema,
            bucket_spec,
        )

    reports_table = build_table("seen_reports", REPORT_KEY, report_stream)
    storms_table = build_table("seen_storms", [], storm_stream)
    empty_exposed_df = get_exposed_reports(
        reports_table.read(before=0), storms_table.read(before=0)
    )
    exposed_table = build_table("exposed_reports", REPORT_KEY, empty_exposed_df)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "arrivals")
        new_reports_df = batch_df.filter("report_id IS NOT NULL")
        batch_storms_df = (
            batch_df.filter("report_id IS NULL").select(*PROVINCE_MONTH).distinct()
        )
        existing_storms_df = storms_table.read(before=batch_id, near=batch_storms_df)
        new_storms_df = materialize(
            batch_storms_df.join(existing_storms_df, list(PROVINCE_MONTH), "left_anti"),
            "storms",
        )
        reports_table.upsert(new_reports_df, version=batch_id)
        storms_table.upsert(new_storms_df, version=batch_id)
        report_lookup_keys = shift_months(
            new_storms_df, list(_EXPOSURE_LAGS.values()), "lag"
        )
        newly_exposed_df = get_exposed_reports(
            reports_table.read(before=batch_id, near=report_lookup_keys), new_storms_df
        )
        candidates_df = materialize(
            newly_exposed_df.drop(*_EXPOSURE_LAGS).unionByName(new_reports_df),
            "candidates",
        )
        storm_lookup_keys = shift_months(
            candidates_df, [-lag for lag in _EXPOSURE_LAGS.values()], "lag"
        )
        exposed_table.upsert(
            get_exposed_reports(
                candidates_df, storms_table.read(near=storm_lookup_keys)
            ),
            version=batch_id,
        )

    combined_stream = union_all([report_stream, storm_stream])
    run_available_now(
        build_foreach_batch_writer(
            combined_stream, output_root, "exposed_reports", join_batch
        )
    )
    return exposed_table.read()
