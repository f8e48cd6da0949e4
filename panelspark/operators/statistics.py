"""Descriptive statistics that stay distributed even with low-cardinality grouping keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from panelspark.operators.balance import join_aggregate
from panelspark.operators.series import Series
from panelspark.sources.workspace import materialize


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for an even count.

    Nulls are ignored and all-null groups are omitted. Spark's built-in exact median collects each
    group's values in one task; this ranks them in parallel slices instead.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    value_counts = materialize(
        non_null_df.groupBy(*group_cols, value_col).agg(count("*").alias("_ties")),
        "levels",
    )
    totals = value_counts.groupBy(*group_cols).agg(F.sum("_ties").alias("_total"))
    ranked = Series.of(value_counts, group_cols, [value_col]).running_total(
        value_counts, "_rank", col("_ties")
    )
    is_middle = col("_total").between(
        (col("_rank") - col("_ties")) * 2, col("_rank") * 2
    )
    middle_values = join_aggregate(ranked, totals, group_cols).filter(is_middle)
    return middle_values.groupBy(*group_cols).agg(avg(value_col).alias(output_col))


def correlation(col1: Column, col2: Column) -> Column:
    """Return a Pearson correlation aggregate over non-null pairs; null if either is constant."""
    x = when(col2.isNotNull(), col1)
    y = when(col1.isNotNull(), col2)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
