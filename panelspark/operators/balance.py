"""Helpers for partition sizing and data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 250_000


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def estimate_partition_count(materialized_df: DataFrame) -> int:
    """Return a partition count that keeps tasks small, for steps that hold many copies of a row."""
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, materialized_df.count() // _ROWS_PER_TASK)


def sort_partition_settings(materialized_df: DataFrame) -> dict[str, str]:
    """Return SQL settings that sort a large table in more partitions to avoid spilling."""
    spark = materialized_df.sparkSession
    num_tasks = estimate_partition_count(materialized_df)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return {}
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate over the same keys.

    Spark broadcasts the aggregate if it is small. Otherwise, skew join optimization applies only if
    both sides come directly from a shuffle, so the aggregate is rebalanced to force one.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)
