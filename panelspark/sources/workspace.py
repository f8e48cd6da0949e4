"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import get_parent_session, with_settings
from panelspark.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"
# Above this size, the cost of a garbage collection is negligible compared with the write.
_LARGE_TABLE_BYTES = 128 << 20
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    It may only be unset in local mode, which falls back to a temporary directory that is deleted
    on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="panelspark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/panelspark/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared directory."""
    return output_dir or new_folder_path(spark, "output")


def store_parquet(
    df: DataFrame, path: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and return a DataFrame that reads it back.

    Any SQL ``settings`` (see ``with_settings``) apply only while computing the table.
    """
    spark = df.sparkSession
    with_settings(df, settings or {}).write.parquet(
        path, "overwrite", compression=PARQUET_CODEC
    )
    if filesystem.size(spark, path) > _LARGE_TABLE_BYTES:
        # Spark only cleans up finished shuffle files after a garbage collection on the driver.
        spark._jvm.System.gc()
    return get_parent_session(spark).read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, name: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it can be reused without recomputation.

    Unlike caching, this survives executor loss, truncates the lineage, and gives readers column
    pruning and accurate size statistics. The files are kept unless created in a ``scratch_space``.
    """
    return store_parquet(df, scratch_folder(df.sparkSession, name), settings)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, deleted when any enclosing ``scratch_space`` exits."""
    path = new_folder_path(spark, name)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(filesystem.remove_folder, spark, path)
    return path


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block.

    Results needed after the block must be written to another path before it exits. Nothing else is
    deleted, so jobs that share a session or the shared directory do not interfere with each other.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield
