"""Joins, sampling and prefix sums with bounded resource use at any data size or skew."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelspark.operators.balance import ensure_min_partitions
from panelspark.sources.workspace import materialize

# Broadcast limits for the number of groups and the number of fixed-width keys.
MAX_BROADCAST_GROUPS = 20_000
MAX_BROADCAST_KEYS = 500_000


def join_skewed_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    largest: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per key and its row count in ``rows``.

    The ``largest`` groups are broadcast, so their rows are not shuffled. The rest use a shuffle
    join, in which no key can hold more than ``1 / largest`` of the rows. The join is null-safe.
    ``how`` is ``inner`` or ``left``.
    """
    aliases = {key: _temp_column_name() for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    lookup = groups_df.withColumnsRenamed(aliases)
    if groups_df.count() <= largest:
        return df.join(broadcast(lookup), condition, how).drop(*aliases.values())
    hot_keys = broadcast(lookup.orderBy(desc("rows"), *aliases.values()).limit(largest))
    shuffle_joined = df.join(hot_keys, condition, "left_anti").join(
        lookup, condition, how
    )
    return (
        df.join(hot_keys, condition).unionByName(shuffle_joined).drop(*aliases.values())
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Mapping[str, Column],
    how: str = "left_semi",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep the rows whose keys are in ``keys_df`` (``left_semi``) or are not (``left_anti``).

    ``keys`` maps numeric columns of ``keys_df`` to expressions over ``df``. ``keys_df`` is counted
    and, if small enough, broadcast to avoid shuffling the texts. The join is null-safe, and rows
    are returned unchanged.
    """
    aliases = {name: _temp_column_name() for name in keys}
    lookup = keys_df.select(
        *(col(name).alias(alias) for name, alias in aliases.items())
    )
    lookup = (
        broadcast(lookup)
        if lookup.count() <= max_broadcast_keys
        else lookup.hint("merge")
    )
    return df.join(
        lookup, [keys[name].eqNullSafe(col(aliases[name])) for name in keys], how
    )


def sample_by_key(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample one row per key for up to ``limit`` numeric keys, taking the smallest key hashes.

    Only the keys are sorted. Rows that share a key are deduplicated by smallest row hash.
    """
    keys = df.select(key).dropna().distinct()
    sampled_keys = keys.orderBy(xxhash64(key, lit(seed)), key).limit(limit)
    sampled_df = df.join(broadcast(sampled_keys), key, "left_semi")
    row = min_by(struct(*df.columns), xxhash64(*df.columns)).alias("row")
    return sampled_df.groupBy(key).agg(row).select("row.*")


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows, without moving them to one partition."""
    return add_prefix_sums(df, order_by, {name: value})


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], values: Mapping[str, Column]
) -> DataFrame:
    """Like ``add_prefix_sum``, but for several named values with a single sort."""
    partition_col = _temp_column_name()
    offset_cols = {name: _temp_column_name() for name in values}
    partitioned = df.repartitionByRange(*order_by).withColumn(
        partition_col, spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    # The totals have one row per partition, so the global window and the broadcast are cheap.
    totals = partitioned.groupBy(partition_col).agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    offsets = (
        sum_preceding(col(name), Window.orderBy(partition_col)).alias(offset_cols[name])
        for name in values
    )
    with_offsets = partitioned.join(
        broadcast(totals.select(partition_col, *offsets)), partition_col
    )
    partition_window = Window.partitionBy(partition_col).orderBy(*order_by)
    sums = {
        name: col(offset_cols[name]) + sum_preceding(value, partition_window)
        for name, value in values.items()
    }
    return with_offsets.withColumns(sums).drop(partition_col, *offset_cols.values())


def limit_partitions(df: DataFrame) -> DataFrame:
    """Use one or two partitions per core, for stages where each task emits a fixed-size result."""
    return ensure_min_partitions(df).coalesce(
        2 * df.sparkSession.sparkContext.defaultParallelism
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with cloudpickle, so executors need not have its classes."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Request a JVM garbage collection, which Spark needs in order to delete unused shuffle files.

    The most recent job's files are still referenced by Spark's listeners and are not deleted.
    """
    spark._jvm.System.gc()


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id``."""
    return xxhash64("text")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"
