"""Scratch tables of serialized Arrow batches, for data that NumPy tasks read repeatedly.

Spark converts a table for Python row by row, which costs more than most aggregations over it. Here
each stored value is a *bundle*, a whole Arrow batch, so rows are converted once for all passes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import get_parent_session, with_settings
from panelspark.sources.workspace import scratch_folder

Batches = Iterator[pa.RecordBatch]

BUNDLE_BYTES = 8 << 20
_SCHEMA = "rows long, bundle binary"
# Bundles are large and already compressed, so Parquet should buffer only a few at a time.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}
_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


@dataclass(frozen=True, eq=False)
class Bundles:
    """A DataFrame-like view of the serialized Arrow batches in ``stored``.

    If ``places`` is given, only the columns at those indices are deserialized.
    """

    stored: DataFrame
    places: Sequence[int] = ()

    @property
    def sparkSession(self) -> SparkSession:
        """The session that reads the bundles."""
        return self.stored.sparkSession

    def count(self) -> int:
        """Return the total number of rows across all bundles."""
        return self.stored.agg(F.sum("rows")).first()[0] or 0

    def mapInArrow(self, func: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to the deserialized batches of each partition."""
        column_indices = list(self.places)
        return self.stored.mapInArrow(
            lambda batches: func(_deserialize_batches(batches, column_indices)), schema
        )


def bundle(
    rows: DataFrame | Bundles,
    name: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    codec: str = "zstd",
) -> Bundles:
    """Like ``materialize``, but apply ``transform`` to each batch and store the result as bundles.

    Setting ``codec`` to lz4 uses more space but makes every pass faster.
    """
    spark = get_parent_session(rows.sparkSession)
    size = BUNDLE_BYTES
    folder = scratch_folder(spark, name)
    serialized_df = rows.mapInArrow(
        lambda batches: _serialize_batches(map(transform, batches), size, codec),
        _SCHEMA,
    )
    serialized_df.write.options(**_WRITE_OPTIONS).parquet(folder)
    return Bundles(
        with_settings(spark.read.schema(_SCHEMA).parquet(folder), _READ_SETTINGS)
    )


def _serialize_batches(batches: Batches, size: int, codec: str) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    for batch in _resize_batches(batches, size):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"rows": [len(batch)], "bundle": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_batches(serialized_batches: Batches, places: list[int]) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False, included_fields=places)
    for batch in serialized_batches:
        for payload in batch["bundle"]:
            yield from pa.ipc.open_stream(payload.as_buffer(), options=options)


def _resize_batches(batches: Batches, size: int) -> Batches:
    """Merge or split batches so that each holds up to about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        if buffer and buffered_bytes + batch.nbytes > size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        if batch.nbytes > size:
            rows_per_slice = math.ceil(len(batch) / math.ceil(batch.nbytes / size))
            yield from (
                batch.slice(start, rows_per_slice)
                for start in range(0, len(batch), rows_per_slice)
            )
        else:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
