"""Integer 0/1 flag expressions that are never null."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_null_flag(columns: Iterable[str]) -> Column:
    """Return 1 if any of the columns is null, else 0."""
    return to_flag(
        reduce(operator.or_, (col(name).isNull() for name in columns), lit(False))
    )


def decrease_flag(relative_change: Column, threshold_pct: float) -> Column:
    """Return 1 for a decrease of at least ``threshold_pct`` percent; 0 otherwise or if null."""
    return to_flag(relative_change <= -threshold_pct / 100)
