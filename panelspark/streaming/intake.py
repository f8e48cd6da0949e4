"""Streaming ingestion of dose workbooks. A re-uploaded file replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelspark.operators.latest import latest_per_key
from panelspark.plans.ingest.workbooks import (
    FIELDS_BY_KIND,
    accepted_rows,
    rejected_workbooks,
    materialize_workbooks,
)
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.quarantine import quarantine
from panelspark.sources.tables import read_stream
from panelspark.sources.workspace import resolve_output_folder
from panelspark.streaming.runner import run_available_now, build_foreach_batch_writer

_VERSION_COLUMNS = ("uploaded_at", "upload_id")


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the rows from the latest valid upload of each dose workbook."""
    output_root = resolve_output_folder(spark, output_dir)
    uploads_df = read_stream(spark, data_dir, "workbook_uploads", files_per_batch)
    version_schema = uploads_df.select("file_name", *_VERSION_COLUMNS).schema
    uploads_table = KeyedTable(
        spark, f"{output_root}/current_uploads", ["file_name"], version_schema
    )
    fields_ddl = ", ".join(
        f"{field.name} {field.type}" for field in FIELDS_BY_KIND["dose"]
    )
    row_schema = StructType.fromDDL(
        f"file_name string, upload_id bigint, sheet_row int, {fields_ddl}"
    )
    rows_table = KeyedTable(
        spark, f"{output_root}/current_workbook_rows", ["file_name"], row_schema
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        workbooks_df = materialize_workbooks(batch_df, "dose")
        quarantine(
            rejected_workbooks(workbooks_df),
            output_root,
            f"arriving_workbooks/batch={batch_id}",
        )
        valid_df = workbooks_df.filter(col("status") == "ok").select(
            *version_schema.names
        )
        file_names_df = valid_df.select("file_name").distinct()
        existing_df = uploads_table.read(before=batch_id).join(
            file_names_df, "file_name", "left_semi"
        )
        latest_versions_df = latest_per_key(
            existing_df.unionByName(valid_df), ["file_name"], _VERSION_COLUMNS
        )
        latest_uploads_df = workbooks_df.join(
            latest_versions_df, "upload_id", "left_semi"
        )
        uploads_table.upsert(latest_uploads_df, version=batch_id)
        # Delete the file's existing rows explicitly, because its new version may have no rows.
        new_rows_df = accepted_rows(
            latest_uploads_df, "dose", keep=["file_name", "upload_id"]
        )
        rows_table.upsert(new_rows_df, removed=latest_uploads_df, version=batch_id)

    run_available_now(
        build_foreach_batch_writer(
            uploads_df, output_root, "workbook_intake", ingest_batch
        )
    )
    return rows_table.read()
