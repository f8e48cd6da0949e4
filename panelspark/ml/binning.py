"""Quantile binning of features for tree splits.

Each fit computes its own bin edges from its training rows only, so held-out rows never leak into
them.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.ml.learner import (
    FIT_ID,
    TrainingSet,
    cached,
    replicate_rows,
    join_fit_parameters,
    with_sql_columns,
)
from panelspark.ml.sampling import cached_sample

BIN_BITS = 8
_ROWS_PER_BIN = 64


@dataclass(frozen=True, eq=False)
class Bins:
    """Ascending bin ``edges`` per fit and feature. A value's bin is the number of edges below it.

    A row's bin indices are bit-packed into bigint ``columns``, using 4 bits each when they fit.
    """

    edges: np.ndarray

    @property
    def count(self) -> int:
        """The number of bins per feature."""
        return self.edges.shape[2] + 1

    @property
    def columns(self) -> list[str]:
        """The names of the columns that hold a row's packed bin indices."""
        return [
            f"_bins{word}"
            for word in range(math.ceil(self.edges.shape[1] / self._per_word))
        ]

    def add_to(self, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Add the packed bin ``columns``, using a binary search over the fit's edges."""
        levels = (self.count - 1).bit_length()
        padding = ((0, 0), (0, 0), (1, 2**levels - self.count))
        rows = join_fit_parameters(
            rows, _edges=np.pad(self.edges, padding, constant_values=np.inf)
        )
        edge_cols = [f"_edge{i}" for i in range(len(inputs))]
        lower_bounds = [str(i << levels) for i in range(len(inputs))]
        for level in reversed(range(levels)):
            search_exprs = (
                f"if({value} > _edges[{edge} | _step], {edge} | _step, {edge})"
                for value, edge in zip(inputs, lower_bounds)
            )
            rows = with_sql_columns(
                replicate_rows(rows, "_step", [2**level]),
                dict(zip(edge_cols, search_exprs)),
            )
            lower_bounds = edge_cols

        mask = 2**levels - 1
        bit_fields = {name: [] for name in self.columns}
        for i, edge in enumerate(edge_cols):
            word, offset = divmod(i * self._bits, 64)
            bit_fields[self.columns[word]].append(
                f"shiftleft(bigint({edge} & {mask}), {offset})"
            )
        packed_exprs = {name: " | ".join(parts) for name, parts in bit_fields.items()}
        return with_sql_columns(rows, packed_exprs).drop("_edges", "_step", *edge_cols)

    def of(self, index_sql: str) -> str:
        """Return SQL that unpacks the bin of the feature whose index is given by ``index_sql``."""
        word, *remaining_cols = self.columns
        for i, name in enumerate(remaining_cols, 1):
            word = f"if({index_sql} < {i * self._per_word}, {word}, {name})"
        # Shift distances are taken modulo 64, so the offset needs no explicit wrapping.
        offset = f"shiftleft({index_sql}, {self._bits.bit_length() - 1})"
        return f"(shiftright({word}, {offset}) & {2**self._bits - 1})"

    @property
    def _bits(self) -> int:
        return 4 if self.count <= 16 else BIN_BITS

    @property
    def _per_word(self) -> int:
        return 64 // self._bits


def quantile_bins(training: TrainingSet, n_bins: int, max_rows: int) -> Bins:
    """Compute equal-frequency bins from each fit's first sampled rows, using 64 rows per bin.

    Ties can make the bins uneven. If they leave an edge unused, the minimum value gets its own bin.
    """
    if not 2 <= n_bins <= 2**BIN_BITS:
        raise ValueError(f"trees need from 2 to {2**BIN_BITS} bins")
    sample_size = min(_ROWS_PER_BIN * n_bins, max_rows)
    percentages = ", ".join(f"{i / n_bins}D" for i in [*range(1, n_bins), 0])
    # At this accuracy the sketch keeps every value, so the quantiles are exact.
    quantile_exprs = (
        f"percentile_approx({x}, array({percentages}), {4 * sample_size})"
        for x in training.inputs
    )
    with cached_sample(training, sample_size) as sample_df:
        quantile_rows = (
            sample_df.groupBy(FIT_ID).agg(*map(expr, quantile_exprs)).collect()
        )
    edges = np.full((len(training.fits), len(training.inputs), n_bins - 1), np.inf)
    for fit, *quantiles in quantile_rows:
        for feature_idx, values in enumerate(quantiles):
            distinct_edges = list(dict.fromkeys(values))[: n_bins - 1]
            edges[fit, feature_idx, : len(distinct_edges)] = sorted(distinct_edges)
    return Bins(edges)


def binned_sample(
    training: TrainingSet, n_bins: int, max_rows: int
) -> AbstractContextManager[tuple[Bins, DataFrame]]:
    """Provide the bins and a cached sample of ``_place``, ``_label`` and bins per ``FIT_ID``."""

    @contextmanager
    def prepare() -> Iterator[tuple[Bins, DataFrame]]:
        with cached_sample(training, max_rows) as sample_df:
            bins = quantile_bins(training, n_bins, max_rows)
            binned_df = bins.add_to(sample_df, training.inputs)
            with cached(
                binned_df.select(FIT_ID, "_place", "_label", *bins.columns)
            ) as binned_df:
                yield bins, binned_df

    return training.shared.use(("binned sample", n_bins, max_rows), prepare)
