"""Exact, deterministic stratified splits and folds that never shuffle the full rows.

Hashing each row's key gives a pseudo-random order within its stratum. Two passes over a narrow
projection find the hash values at which to split that order. A row's split then depends only on
its own hash, so any number of stratifications can be expressed as plain columns.
"""

import json
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    row_number,
    shiftright,
    xxhash64,
)

# All split points are embedded in the query plan, so strata must be low-cardinality (e.g. labels).
MAX_SPLIT_POINTS = 100_000


class Stratification(NamedTuple):
    """An integer ``stratum`` column and the ``seed`` for the random order within each stratum."""

    stratum: Column
    seed: int | str


def fold_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    stratifications: Mapping[Hashable, Stratification],
    num_folds: int,
) -> dict[Hashable, Column]:
    """Return a fold index column per stratification; fold sizes in a stratum differ by at most 1.

    ``key_cols`` must be a unique key, and ``df`` should be materialized, as it is read several
    times. The columns also work on any other table that has the key and the stratum.
    """
    return _split_index_columns(
        df,
        key_cols,
        stratifications,
        [Fraction(fold, num_folds) for fold in range(1, num_folds)],
    )


def holdout_column(
    df: DataFrame,
    key_cols: Sequence[str],
    stratification: Stratification,
    fraction: Fraction,
) -> Column:
    """Return 1 for ``fraction`` of each stratum's rows, rounded half up, and 0 for the rest."""
    return (
        1
        - _split_index_columns(df, key_cols, {"holdout": stratification}, [fraction])[
            "holdout"
        ]
    )


def _split_index_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    stratifications: Mapping[Hashable, Stratification],
    fractions: Sequence[Fraction],
) -> dict[Hashable, Column]:
    """Return a split index column per stratification, splitting at the cumulative ``fractions``."""
    strata = [spec.stratum.cast("int") for spec in stratifications.values()]
    seeds = [lit(str(spec.seed)) for spec in stratifications.values()]
    exploded_df = df.select(
        *key_cols, posexplode(array(*strata)).alias("draw", "stratum")
    )
    row_hash = xxhash64(array(*seeds)[col("draw")], *key_cols).alias("ticket")
    split_points = _find_split_points(
        exploded_df.select("draw", "stratum", row_hash), fractions, df.count()
    )

    def build_split_column(index: int) -> Column:
        # Plain comparisons support codegen, whereas a higher-order function would be interpreted.
        stratum_ids = from_json(
            lit(json.dumps(list(split_points[index]))), "array<int>"
        )
        all_thresholds = from_json(
            lit(json.dumps(list(split_points[index].values()))), "array<array<bigint>>"
        )
        thresholds = get(
            all_thresholds, array_position(stratum_ids, strata[index]).cast("int") - 1
        )
        row_hash = xxhash64(seeds[index], *key_cols)
        conditions = (
            (row_hash >= get(thresholds, i)).eqNullSafe(True)
            for i in range(len(fractions))
        )
        return sum((condition.cast("int") for condition in conditions), lit(0))

    return {
        name: build_split_column(index) for index, name in enumerate(stratifications)
    }


def _find_split_points(
    hashes_df: DataFrame, fractions: Sequence[Fraction], row_count: int
) -> dict[int, dict[int, list[int]]]:
    """Return the first hash after each cumulative fraction, by stratification index and stratum.

    Hashes are counted in about sqrt(row_count) buckets, and only buckets that contain a split point
    are sorted.
    """
    bucket_bits = row_count.bit_length() // 2 + 1
    bucketed_df = hashes_df.withColumn("range", shiftright("ticket", 64 - bucket_bits))
    stratum_window = Window.partitionBy("draw", "stratum")
    target_counts = [
        expr(
            f"(total * {2 * fraction.numerator} + {fraction.denominator}) div {2 * fraction.denominator}"
        )
        for fraction in fractions
    ]
    split_buckets = (
        bucketed_df.groupBy("draw", "stratum", "range")
        .count()
        .withColumn("total", F.sum("count").over(stratum_window))
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("range")) - col("count"),
        )
        .select("*", posexplode(array(*target_counts)).alias("cut", "quota"))
        .withColumn("place", col("quota") - col("before") + 1)
        .filter(col("place").between(1, col("count")))
        .select("draw", "stratum", "range", "cut", "place")
        .limit(MAX_SPLIT_POINTS + 1)
    )
    bucket_window = Window.partitionBy("draw", "stratum", "cut").orderBy("ticket")
    split_rows = (
        bucketed_df.join(broadcast(split_buckets), ["draw", "stratum", "range"])
        .withColumn("rank", row_number().over(bucket_window))
        .filter(col("rank") == col("place"))
        .collect()
    )
    if len(split_rows) > MAX_SPLIT_POINTS:
        raise ValueError(
            f"too many strata: they need more than {MAX_SPLIT_POINTS} cuts"
        )
    split_points = defaultdict(lambda: defaultdict(list))
    for row in split_rows:
        split_points[row.draw][row.stratum].append(row.ticket)
    return split_points
