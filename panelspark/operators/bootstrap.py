"""Cluster bootstrap: resample whole clusters for statistics that can be computed from sums."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

_MAX_BUCKETS = 65_536


def bootstrap_sums(
    clusters: DataFrame,
    key: str,
    value_columns: Sequence[str],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return one row per ``resample`` with the sums of ``value_columns`` over the sampled clusters.

    ``clusters`` must be materialized and have one row per ``key``. Each resample draws as many
    clusters as the input has, with replacement. Clusters are hashed into buckets; each task derives
    its bucket's sample size from the seed and samples locally. This gives an exact multinomial
    sample while shuffling only one sum per bucket and resample.
    """
    num_buckets = min(_MAX_BUCKETS, math.isqrt(clusters.count()) // 4 + 1)
    bucketed_df = clusters.select(
        key, *value_columns, pmod(F.hash(key), lit(num_buckets)).alias("bucket")
    )
    bucket_sizes = np.zeros(num_buckets)
    for bucket, size in bucketed_df.groupBy("bucket").count().collect():
        bucket_sizes[bucket] = size

    def resample_bucket(bucket_rows: pa.Table) -> pa.Table:
        bucket = bucket_rows["bucket"][0].as_py()
        sorted_rows = bucket_rows.sort_by(key)
        values = np.column_stack(
            [sorted_rows[name].to_numpy() for name in value_columns]
        ).astype(float)
        shared_rng = np.random.default_rng([seed, num_buckets])
        bucket_rng = np.random.default_rng([seed, bucket])
        sums = np.empty((num_resamples, len(value_columns)))
        for resample in range(num_resamples):
            sample_size = shared_rng.multinomial(
                int(bucket_sizes.sum()), bucket_sizes / bucket_sizes.sum()
            )[bucket]
            sums[resample] = values[
                bucket_rng.integers(len(values), size=sample_size)
            ].sum(axis=0)
        return pa.table(
            {"resample": np.arange(num_resamples), **dict(zip(value_columns, sums.T))}
        )

    schema = ", ".join(
        ["resample bigint", *(f"{name} double" for name in value_columns)]
    )
    partial_sums = bucketed_df.groupBy("bucket").applyInArrow(resample_bucket, schema)
    return partial_sums.groupBy("resample").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
