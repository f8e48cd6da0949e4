"""Skew-resistant, exact lags, row numbers and running totals.

A window partitioned by entity sends all of an entity's rows to one task. To avoid this skew, an
entity with more rows than the per-task average is range-partitioned into *slices*, with split
points at evenly spaced rows of a sorted sample. Windows then run per slice:

* For lags, rows in an *overlap* around each split point are replicated to the adjacent slice. Each
  side spans as many sampled rows as the maximum lag, so it contains at least that many rows.
* For running totals, each slice adds the subtotal of the preceding slices.

Sampling affects only load balancing, never the result. If no entity is skewed, plain windows are
used.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from panelspark.functions.flags import to_flag

# Session setting: entities with fewer rows than this are never sliced.
MIN_SLICED_ROWS_SETTING = "spark.panelspark.series.minSlicedRows"
_MIN_SLICED_ROWS = 50_000
# Caps the sample and all collected or broadcast data, regardless of input size.
_MAX_SLICES = 16_384
_SLICES_PER_TASK = 4
_MARGINS_PER_SLICE = 24
# Boundary keys are embedded in the plan as JSON literals; the default formats drop microseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class Shift(NamedTuple):
    """A lag of ``column`` by ``offset`` rows (a lead if negative); ``default`` if out of range."""

    column: str
    offset: int
    default: object = None


@dataclass(frozen=True, eq=False)
class Series:
    """A window partitioned by ``entity`` and sorted ascending by ``order``, with no ties allowed.

    ``marks`` holds three boundary keys per split: the overlap start, the split point and the
    overlap end. They are stored as the levels of a binary search tree, which is empty if no entity
    is sliced.
    """

    entity: tuple[str, ...]
    order: tuple[str, ...]
    reach: int = 4
    marks: tuple[Column, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        entity: Sequence[str],
        order: Sequence[str],
        entity_counts: DataFrame | None = None,
        reach: int = 4,
    ) -> Self:
        """Build a series from ``df``, slicing entities that are too large for one task.

        This runs Spark jobs on the key columns, so ``df`` should be cheap to read. To skip the
        counting pass, provide ``entity_counts`` with each entity's row count in a ``rows`` column.
        The series supports shifts of up to ``reach`` rows on any table with all the keys of ``df``.
        """
        if entity_counts is None:
            entity_counts = df.groupBy(*entity).agg(F.count("*").alias("rows"))
        total_rows, max_entity_rows = entity_counts.agg(
            F.sum("rows"), F.max("rows")
        ).first()
        conf = df.sparkSession.conf
        num_tasks = min(
            int(conf.get("spark.sql.shuffle.partitions")),
            _MAX_SLICES // _SLICES_PER_TASK,
        )
        # Slicing small entities is not worth the overhead, but a global window is always sliced.
        min_rows = (
            int(conf.get(MIN_SLICED_ROWS_SETTING, str(_MIN_SLICED_ROWS)))
            if entity
            else 1
        )
        skew_threshold = max(min_rows, (total_rows or 0) // num_tasks)
        series = cls(tuple(entity), tuple(order), reach)
        if (max_entity_rows or 0) <= skew_threshold:
            return series
        skewed_entities = entity_counts.filter(col("rows") > skew_threshold)
        return replace(
            series, marks=series._sample_marks(df, skewed_entities, skew_threshold)
        )

    @property
    def partition(self) -> list[str]:
        """The window partition columns."""
        return [*self.entity, "_slice"] if self.marks else list(self.entity)

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_zone``, the number of boundaries at or before the row's key, and ``_slice``."""
        result = df.withColumn("_key", struct(*self.entity, *self.order))
        result = self._count_marks(result, "_zone", lambda bound: bound <= col("_key"))
        return result.withColumn("_slice", _slice_id("_zone")).drop("_key")

    def copy_to_slices(self, df: DataFrame) -> DataFrame:
        """Replicate entity-level rows to each of the entity's slices, to join on ``partition``."""
        if not self.marks:
            return df
        entity_key = struct(*self.entity)
        result = self._count_marks(
            df, "_from", lambda bound: bound.dropFields(*self.order) < entity_key
        )
        result = self._count_marks(
            result, "_to", lambda bound: bound.dropFields(*self.order) <= entity_key
        )
        slice_ids = explode(sequence(_slice_id("_from"), _slice_id("_to")))
        return result.withColumn("_slice", slice_ids).drop("_from", "_to")

    def shift(self, df: DataFrame, shifts: Mapping[str, Shift]) -> DataFrame:
        """Add one lag or lead column per entry in ``shifts``."""
        return self.shift_in_slices(df, shifts).drop("_slice")

    def shift_in_slices(self, df: DataFrame, shifts: Mapping[str, Shift]) -> DataFrame:
        """Like ``shift``, but keep ``_slice`` so that a join on ``partition`` needs no shuffle."""
        offsets = [shift.offset for shift in shifts.values()]
        if max(map(abs, offsets)) > self.reach:
            raise ValueError(
                f"this series was made for shifts of at most {self.reach} rows"
            )
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        lag_cols = {name: lag(*shift).over(window) for name, shift in shifts.items()}
        if not self.marks:
            return df.withColumns(lag_cols | {"_slice": lit(0)})

        slice_id = col("_slice")
        overlap_side = col("_zone") % 3
        target_slices = (
            when(
                (overlap_side == 1) & lit(max(offsets) > 0),
                array(slice_id, slice_id + 1),
            )
            .when(
                (overlap_side == 2) & lit(min(offsets) < 0),
                array(slice_id, slice_id - 1),
            )
            .otherwise(array(slice_id))
        )
        return (
            self.with_slices(df)
            .select("*", posexplode(target_slices).alias("_guest", "_host"))
            .withColumn("_slice", col("_host"))
            .withColumns(lag_cols)
            .filter(col("_guest") == 0)
            .drop("_zone", "_guest", "_host")
        )

    def running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add the per-entity cumulative sum of a non-null ``amount``, including the current row.

        For a global series (no entity columns), the output partitions are in sort order.
        """
        return self.total_in_slices(df, output_col, amount).drop("_slice")

    def total_in_slices(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Like ``running_total``, but a subsequent join on ``partition`` needs no shuffle."""
        partition_cols = self.partition
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        running_sum = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.marks:
            return df.withColumn(output_col, running_sum)

        sliced_df = self.with_slices(df)
        if not self.entity:
            sliced_df = sliced_df.repartitionById(
                2 ** len(self.marks) // 3 + 1, col("_slice")
            )
        slice_window = Window.partitionBy(*self.entity).orderBy("_slice")
        preceding_sum = F.sum("_subtotal").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only entities that span a split point need an offset, so there is at most one row per split.
        slice_offsets = (
            sliced_df.groupBy(*partition_cols)
            .agg(F.sum(amount).alias("_subtotal"))
            .select(
                struct(*partition_cols).alias("_carried_to"),
                preceding_sum.alias("_carried"),
            )
            .filter(col("_carried").isNotNull())
        )
        return (
            sliced_df.withColumn(output_col, running_sum)
            .join(
                broadcast(slice_offsets),
                struct(*partition_cols) == col("_carried_to"),
                "left",
            )
            .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
            .drop("_zone", *slice_offsets.columns)
        )

    def number_rows(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each entity as a bigint."""
        return self.running_total(df, output_col, lit(1))

    def _count_marks(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count the boundaries that satisfy ``predicate`` using binary search.

        One projection per tree level keeps the search within generated code.
        """
        result = df.withColumn(output_col, lit(0))
        count = col(output_col)
        for level in self.marks:
            result = result.withColumn(
                output_col, count * 2 + to_flag(predicate(get(level, count)))
            )
        return result

    def _sample_marks(
        self, df: DataFrame, skewed_entities: DataFrame, skew_threshold: int
    ) -> tuple[Column, ...]:
        """Select slice boundaries from a sorted sample of the skewed entities' keys."""
        key_cols = [*self.entity, *self.order]
        stride = _MARGINS_PER_SLICE * self.reach
        # The struct makes the join null-safe and provides a key even without entity columns.
        entity_key = struct(lit(0), *self.entity)
        # Safe to broadcast: skewed entities exceed the per-task average, so there are fewer than tasks.
        skewed_keys = broadcast(skewed_entities.select(entity_key.alias("_large")))
        sample_df = (
            df.select(*key_cols)
            .sample(min(1.0, _SLICES_PER_TASK * stride / skew_threshold), seed=0)
            .join(skewed_keys, entity_key == col("_large"), "left_semi")
        )
        positions = [stride - 1 - i * self.reach for i in (2, 1, 0)]
        sorted_keys = sort_array(collect_list(struct(*key_cols)))
        boundary_keys = F.filter(
            sorted_keys, lambda _, index: (index % stride).isin(positions)
        )
        candidates_df = sample_df.agg(boundary_keys.alias("marks"))
        candidates = json.loads(
            candidates_df.select(to_json("marks", _LOSSLESS_JSON_OPTIONS)).first()[0]
        )
        boundaries = []
        for start, split_point, end in zip(
            candidates[::3], candidates[1::3], candidates[2::3]
        ):
            # Skip overlaps that span two entities, as they would include every entity in between.
            if all(start.get(name) == end.get(name) for name in self.entity):
                boundaries += [start, split_point, end]
        return _binary_search_levels(boundaries, candidates_df.schema["marks"].dataType)


def _slice_id(zone_col: str) -> Column:
    return expr(f"int(({zone_col} + 1) div 3)")


def _binary_search_levels(
    boundaries: list[dict], array_type: DataType
) -> tuple[Column, ...]:
    """Convert sorted boundaries to array literals, one per level of a binary search tree."""
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    levels = (json.dumps(boundaries[step - 1 :: 2 * step]) for step in steps)
    return tuple(
        from_json(lit(level), array_type, _LOSSLESS_JSON_OPTIONS) for level in levels
    )
