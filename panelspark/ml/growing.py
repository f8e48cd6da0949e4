"""Level-wise growth of many regression trees at once, with one aggregation per level.

Each level sums gradients and Hessians by (fit, tree, node, feature, bin) and selects each node's
split with the highest second-order gain (Chen and Guestrin, 2016). With the label as the gradient
and a Hessian of 1, this gain is the decrease in Gini impurity, so forests and boosting share the
same algorithm. Rows are partitioned by fit, so histograms are never shuffled and only the selected
splits are collected to the driver.

Trees are complete binary trees. The root is node 1, node ``n`` has children ``2n`` and ``2n + 1``,
and a node's *slot* (its flat index within a fit) is ``tree << depth | n``. A split is encoded as
``feature << BIN_BITS | bin`` and sends rows above that bin to the right. A node with insufficient
gain splits at the last bin, which sends all rows to the left.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from panelspark.ml.binning import BIN_BITS, Bins
from panelspark.ml.learner import (
    FIT_ID,
    in_steps,
    join_fit_parameters,
    with_sql_columns,
)

# The gradient and Hessian are packed as fixed-point values into the two halves of one bigint. A
# single exact integer sum then adds both, so splits do not depend on row order.
_FIXED_POINT_SCALE = 2**12
_LOW_32_BITS_MASK = 2**32 - 1
MAX_TREE_ROWS = 500_000
_MIN_SPLIT_GAIN = 1e-9
_BIN_MASK = 2**BIN_BITS - 1


class Trees(NamedTuple):
    """Node splits and per-leaf gradient and Hessian sums, indexed by fit and tree."""

    splits: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray


def amount(gradient: str, hessian: str) -> str:
    """Return SQL that packs a row's gradient and Hessian, each at most 1 in magnitude."""
    return f"shiftleft(bigint(rint(({gradient}) * {_FIXED_POINT_SCALE})), 32) + ceil(({hessian}) * {_FIXED_POINT_SCALE})"


def traverse_trees(
    rows: DataFrame, bins: Bins, levels: int, roots: Mapping[str, str]
) -> DataFrame:
    """Add the node that each row reaches in the given trees of its fit's ``_splits``.

    ``roots`` maps each output column name to a SQL expression for slot 0 of its tree.
    """
    for level in range(levels):
        child_exprs = {
            name: _child_node_sql(bins, name if level else "1", root)
            for name, root in roots.items()
        }
        rows = with_sql_columns(rows, child_exprs)
    return rows


@dataclass(frozen=True)
class TreeGrower:
    """Grows ``trees`` trees per fit. Each child needs a Hessian sum of at least ``min_weight``.

    ``choices`` holds the candidate feature subsets for each fit; each node selects one by hash.
    """

    bins: Bins
    trees: int
    depth: int
    rows_per_tree: int
    choices: Sequence[Sequence[Sequence[int]]]
    min_weight: float
    penalty: float = 0.0
    _unit, _base = _FIXED_POINT_SCALE, _LOW_32_BITS_MASK + 1

    def __post_init__(self) -> None:
        if self.rows_per_tree > MAX_TREE_ROWS or min(self.trees, self.depth) < 1:
            raise ValueError(
                f"a tree has at least one level and at most {MAX_TREE_ROWS} rows"
            )

    def unsplit(self) -> np.ndarray:
        """Return the initial splits array, in which every node sends all rows to the left."""
        dtype = np.min_scalar_type(-self.bins.edges.shape[1] << BIN_BITS)
        return np.full(
            (len(self.choices), self.trees, 2**self.depth), self.bins.count - 1, dtype
        )

    def grow(self, rows: DataFrame) -> Trees:
        """Grow trees from rows with ``FIT_ID``, ``_tree``, ``_amount`` and bin columns.

        The rows are scanned once per level.
        """
        splits = self.unsplit()
        queries = [*self._slots(), *self._cumulative_histograms(), *self._best_splits()]
        for level in range(self.depth):
            best_splits = in_steps(self._place(rows, splits, level), queries).toArrow()
            fit, slot, split, left_sum, total_sum = (
                column.to_numpy() for column in best_splits.columns
            )
            tree, node = np.divmod(slot, 2**self.depth)
            splits[fit, tree, node] = split

        gradients, hessians = np.zeros((2, *splits.shape), np.float32)
        for side, packed in enumerate([left_sum, total_sum - left_sum]):
            leaf = 2 * node + side - 2**self.depth
            gradient, hessian = np.divmod(packed, self._base)
            gradients[fit, tree, leaf] = gradient / self._unit
            hessians[fit, tree, leaf] = hessian / self._unit
        return Trees(splits, gradients, hessians)

    def _place(self, rows: DataFrame, splits: np.ndarray, level: int) -> DataFrame:
        """Join the per-fit parameters needed to assign each row to a node at this level."""
        levels_up = np.full(len(splits), self.depth - 1 - level, np.int32)
        return join_fit_parameters(
            rows, _splits=splits, _choices=self.choices, _back_up=levels_up
        )

    def _slots(self) -> Iterator[str]:
        """Yield queries that add the ``_slot`` of each row's node.

        Rows descend to the last level and then move back up to the current one, so every level
        reuses the same compiled code.
        """
        root = f"shiftleft(_tree, {self.depth})"
        node = "1"
        for level in range(1, self.depth):
            yield f"SELECT *, {_child_node_sql(self.bins, node, root)} AS _node{level} FROM previous"
            node = f"_node{level}"
        yield f"SELECT *, {root} | shiftright({node}, _back_up) AS _slot FROM previous"

    def _cumulative_histograms(self) -> Iterator[str]:
        """Yield queries for the cumulative per-bin ``_sums`` by node and candidate ``_feature``."""
        feature_bin = (
            f"shiftleft(_feature, {BIN_BITS}) | {self.bins.of('int(_feature)')}"
        )
        yield f"""
            SELECT {FIT_ID}, _slot, {feature_bin} AS _cell, _amount FROM previous
            LATERAL VIEW explode(_choices[pmod(hash(_slot), size(_choices))]) AS _feature"""
        if self.rows_per_tree >> self.depth > 4 * self.bins.count:
            # Pre-aggregate when many rows share a bin, to avoid adding each row to every later bin.
            yield f"""
                SELECT {FIT_ID}, _slot, _cell, sum(_amount) AS _amount
                FROM previous GROUP BY {FIT_ID}, _slot, _cell"""
        yield f"""
            SELECT *, shiftright(_cell, {BIN_BITS}) AS _feature, _cell & {_BIN_MASK} AS _bin
            FROM previous"""
        yield f"""
            SELECT {FIT_ID}, _slot, _feature, array({", ".join(self._sums())}) AS _sums
            FROM previous GROUP BY {FIT_ID}, _slot, _feature"""

    def _sums(self) -> Iterator[str]:
        """Yield SQL for the cumulative sum of ``_amount`` up to and including each bin."""
        return (f"sum(if(_bin <= {n}, _amount, 0L))" for n in range(self.bins.count))

    def _gradient(self, packed: str) -> str:
        return f"shiftright({packed}, 32)"

    def _hessian(self, packed: str) -> str:
        return f"({packed} & {_LOW_32_BITS_MASK})"

    def _best_splits(self) -> Iterator[str]:
        """Yield queries for each node's best split and its packed left-child and total sums."""

        def node_score(packed: str) -> str:
            gradient = f"double({self._gradient(packed)})"
            penalty = self.penalty * self._unit
            return f"{gradient} * {gradient} / ({self._hessian(packed)} + {penalty}D)"

        last_bin = self.bins.count - 1
        min_hessian = max(round(self.min_weight * self._unit), 1)
        yield f"""
            SELECT {FIT_ID}, _slot, int(shiftleft(_feature, {BIN_BITS}) | _bin) AS _split,
                _bin, _left, _sums[{last_bin}] - _left AS _right, _sums[{last_bin}] AS _total
            FROM previous LATERAL VIEW posexplode(_sums) AS _bin, _left"""
        gain = f"({node_score('_left')} + {node_score('_right')} - {node_score('_total')}) / {self._unit}"
        smaller_child_hessian = (
            f"least({self._hessian('_left')}, {self._hessian('_right')})"
        )
        # Break ties in gain by preferring the lowest split.
        yield f"""
            SELECT *, if(_bin = {last_bin}, {_MIN_SPLIT_GAIN}D, {gain}) * (1 - _split * 1e-12D) AS _merit
            FROM previous
            WHERE _bin = {last_bin} OR {smaller_child_hessian} >= {min_hessian}"""
        yield f"""
            SELECT {FIT_ID}, _slot, max_by(_split, _merit), max_by(_left, _merit), max(_total)
            FROM previous GROUP BY {FIT_ID}, _slot"""


@dataclass(frozen=True)
class CountingGrower(TreeGrower):
    """A grower for a 0/1 label as the gradient and a Hessian of 1; ``_amount`` is the ``tally``.

    The summed counts are small enough to pack several bins into one bigint, one bit *lane* per
    bin. A single sum then replaces several and produces the same trees.
    """

    _unit = 1

    def tally(self, label: str) -> str:
        """Return SQL that packs the positive count (high digit) and the row count (low digit)."""
        return f"{label} * {self._base}L + 1"

    @property
    def _base(self) -> int:
        return self.rows_per_tree + 1

    def _sums(self) -> Iterator[str]:
        lane_bits = (self._base**2 - 1).bit_length()
        bins = range(self.bins.count)
        for first_bin in bins[:: 63 // lane_bits]:
            lane_offsets = dict(
                zip(bins[first_bin:], range(0, 64 - lane_bits, lane_bits))
            )
            # Indexed by a row's bin: a multiplier with a 1 in that bin's lane and every later lane.
            multipliers = (
                f"{sum(1 << offset for n, offset in lane_offsets.items() if row_bin <= n)}L"
                for row_bin in bins
            )
            packed_sum = f"sum(_amount * array({', '.join(multipliers)})[_bin])"
            yield from (
                f"shiftright({packed_sum}, {offset}) & {2**lane_bits - 1}"
                for offset in lane_offsets.values()
            )

    def _gradient(self, packed: str) -> str:
        return f"({packed} div {self._base})"

    def _hessian(self, packed: str) -> str:
        return f"({packed} % {self._base})"


def _child_node_sql(bins: Bins, node: str, root: str) -> str:
    """Return SQL for the child of ``node`` that a row is routed to."""
    split = f"_splits[{root} | {node}]"
    goes_right = (
        f"{bins.of(f'shiftright({split}, {BIN_BITS})')} > ({split} & {_BIN_MASK})"
    )
    return f"shiftleft({node}, 1) | int({goes_right})"
