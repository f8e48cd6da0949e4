"""Operators for inputs whose schema is not known in advance."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, names: Iterable[str], context: str) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnError`` listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{context}: required columns {missing} are not among {df.columns}"
        )
    return df


def present_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidate columns that exist in ``df``, in the order given."""
    return [name for name in candidates if name in df.columns]


def first_present_column(df: DataFrame, candidates: Sequence[str], context: str) -> str:
    """Return the first candidate column that exists, or raise ``MissingColumnError``."""
    present = present_columns(df, candidates)
    if not present:
        raise MissingColumnError(
            f"{context}: one of the columns {list(candidates)} is required"
        )
    return present[0]


def reorder_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Move the columns in ``order`` to the front, ignoring any that do not exist."""
    return df.select(
        *present_columns(df, order), *(c for c in df.columns if c not in order)
    )


def ensure_flags(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Ensure the 0/1 flag columns exist, defaulting missing columns and null values to 0."""
    flags = {name: col(name) if name in df.columns else lit(None) for name in names}
    return df.withColumns(
        {n: coalesce(c.cast("int"), lit(0)) for n, c in flags.items()}
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unpivot_records(
    df: DataFrame, records: Iterable[Mapping[str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot several columns at once, turning each input row into one row per record."""
    return df.select(*keep, inline(array_of_structs(records)))


def unpivot_aggregates(
    df: DataFrame, records: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per group and record. Without ``by``, empty input yields all records."""
    aggregated_df = df.groupBy(*by).agg(array_of_structs(records).alias("_records"))
    return aggregated_df.select(*by, inline("_records"))


def array_of_structs(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array column with one struct per record."""
    return array(*(struct(*alias_columns(record)) for record in records))
