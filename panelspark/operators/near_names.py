"""Fuzzy name matching by edit distance, using symmetric-delete blocking to avoid a cross join.

Two names within ``n`` edits become equal after at most ``n`` deletions from each, and so do their
prefixes. These deletion variants are the join key; the exact distance is checked after the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

# Blocking keys use only a prefix of this length, which bounds the number of keys per name.
_KEY_PREFIX_LENGTH = 32


def fuzzy_match_names(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return name pairs within ``max_edits``, with ``distance``, from two single-column tables."""
    (left_column,), (right_column,) = left.columns, right.columns
    parallelism = left.sparkSession.sparkContext.defaultParallelism

    def with_blocking_keys(df: DataFrame, column: str) -> DataFrame:
        # A name can explode into hundreds of keys, but Spark estimates size from the names alone.
        # Repartition and hint a merge join, or it would build all keys in one task and broadcast
        # them through the driver.
        distinct_df = df.repartition(parallelism, column).distinct()
        return distinct_df.withColumn(
            "_key", explode(_blocking_keys(col(column), max_edits))
        ).hint("merge")

    distance = levenshtein(left_column, right_column, max_edits).alias("distance")
    candidate_pairs = (
        with_blocking_keys(left, left_column)
        .join(with_blocking_keys(right, right_column), "_key")
        .select(left_column, right_column)
        .distinct()
    )
    return candidate_pairs.select(left_column, right_column, distance).filter(
        col("distance") >= 0
    )


def _blocking_keys(name: Column, max_deletions: int) -> Column:
    def generate_deletions(variant: Column) -> Column:
        def delete_char_at(index: Column) -> Column:
            return concat(F.left(variant, index), substr(variant, index + 2))

        return transform(sequence(lit(0), length(variant)), delete_char_at)

    variants = array(F.left(name, lit(_KEY_PREFIX_LENGTH)))
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return transform(variants, lambda variant: xxhash64(variant))
