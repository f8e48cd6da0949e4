"""Write streams to keyed tables with exactly-once semantics.

Each job processes all available files and then stops, so it can be run by a scheduler. When
restarted with the same output directory, it resumes from its checkpoint. Changes are stored with
the batch ID as their version, so replaying a batch after an interruption is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.quarantine import quarantine_path
from panelspark.sources.workspace import scratch_space


def build_foreach_batch_writer(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` on each batch's new or changed rows.

    Scratch data is cleaned up after every batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space():
            batch_fn(batch_df, batch_id)

    return (
        _build_checkpointed_writer(stream_df, output_dir, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def build_quarantine_writer(
    rejected_df: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Build a writer that appends a stream of rejected rows to the ``quarantine/<name>`` table."""
    writer = _build_checkpointed_writer(rejected_df, output_dir, f"quarantine_{name}")
    return writer.format("parquet").option("path", quarantine_path(output_dir, name))


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers concurrently until all available input has been processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def upsert_aggregate(
    aggregate_df: DataFrame,
    output_dir: str,
    name: str,
    key_cols: Sequence[str],
    *extra_writers: DataStreamWriter,
) -> DataFrame:
    """Upsert a streaming aggregate's changed groups into the table ``name`` and return its rows."""
    table = KeyedTable(
        aggregate_df.sparkSession, f"{output_dir}/{name}", key_cols, aggregate_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, version=batch_id):
            # The batch is already stored, but Spark commits its state only if the rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    run_available_now(
        build_foreach_batch_writer(aggregate_df, output_dir, name, upsert_batch),
        *extra_writers,
    )
    return table.read()


def _build_checkpointed_writer(
    stream_df: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )
