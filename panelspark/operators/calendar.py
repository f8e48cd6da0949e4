"""Monthly calendar operators. A complete calendar has one row per entity and month, so row offsets
equal month offsets and an entity's row count is bounded by the length of the period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from panelspark.functions.dates import month_index, split_month_index
from panelspark.functions.flags import to_flag
from panelspark.operators.balance import join_aggregate
from panelspark.operators.columns import ensure_flags, alias_columns


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years."""

    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"the period {self.first_year}-{self.last_year} ends before it starts"
            )

    @property
    def first_month(self) -> int:
        """The month index of January in the first year."""
        return self.first_year * 12

    @property
    def months(self) -> int:
        """The number of months in the period."""
        return (self.last_year - self.first_year + 1) * 12

    def covers(self, year: Column) -> Column:
        """Return whether ``year`` falls within the period."""
        return year.between(self.first_year, self.last_year)


def by_month(*entity: str) -> WindowSpec:
    """Return a chronological window per entity, for tables with at most one row per month."""
    return Window.partitionBy(*entity).orderBy("year", "month")


def complete_calendar(
    monthly_df: DataFrame,
    entity: Sequence[str],
    period: Period,
    entity_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Densify to one row per entity and month of the period, with nulls for missing months.

    ``monthly_df`` must have at most one row per entity, year and month. Rows outside the period are
    dropped, but their entity is kept. ``entity_columns`` are aggregates over all of an entity's
    rows, repeated for each month. The input is read once and the result is partitioned by entity,
    so ``by_month`` windows need no further shuffle.
    """
    entity_columns = entity_columns or {}
    value_columns = [
        c
        for c in monthly_df.columns
        if c not in (*entity, "year", "month", *entity_columns)
    ]
    # Explode each row into the months up to the next row; the first row also covers earlier months.
    row_month = col("_own")
    window = by_month(*entity)
    first_month = lit(period.first_month)
    last_month = lit(period.first_month + period.months - 1)
    bounds = {
        "_from": greatest(
            when(F.lag(row_month).over(window).isNotNull(), row_month), first_month
        ),
        "_to": least(lead(row_month).over(window) - 1, last_month),
    }
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        monthly_df.withColumn("_own", month_index())
        .withColumns(
            bounds
            | {
                name: column.over(unbounded_window)
                for name, column in entity_columns.items()
            }
        )
        .filter("_from <= _to")
        .withColumn("_index", explode(sequence("_from", "_to")))
        .select(
            *entity,
            *alias_columns(split_month_index(col("_index"))),
            *entity_columns,
            *(
                when(col("_index") == row_month, col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def shift_months(
    monthly_df: DataFrame, offsets: Sequence[int], offset_column: str
) -> DataFrame:
    """Copy each row once per offset, shifted forward by the months stored in ``offset_column``.

    Spark's size estimate ignores the row growth from the explode. Joins with the result need the
    ``merge`` hint, or Spark may broadcast a large table.
    """
    exploded_df = monthly_df.withColumn(offset_column, explode(lit(list(offsets))))
    return exploded_df.withColumns(
        split_month_index(month_index() + col(offset_column))
    )


def event_flags(
    events: DataFrame, entity: Sequence[str], lags: Mapping[str, int]
) -> DataFrame:
    """Return the entity-months at any of the given lags from an event, with a 0/1 flag per lag."""
    keys = [*entity, "year", "month"]
    flags = {name: F.max(to_flag(col("_lag") == lag)) for name, lag in lags.items()}
    shifted_df = shift_months(events.select(*keys), list(lags.values()), "_lag")
    flags_df = shifted_df.groupBy(*keys).agg(*alias_columns(flags))
    return flags_df.hint("merge") if len(lags) > 1 else flags_df


def flag_events(
    df: DataFrame, events: DataFrame, entity: Sequence[str], lags: Mapping[str, int]
) -> DataFrame:
    """Add one 0/1 column per lag: whether the entity had an event that many months earlier.

    A negative lag looks ahead. Events are shifted and aggregated first, so ``df`` needs only one
    join and its rows are never duplicated.
    """
    flags_df = event_flags(events, entity, lags)
    keys = [*entity, "year", "month"]
    return ensure_flags(join_aggregate(df, flags_df, keys, "left"), list(lags))
