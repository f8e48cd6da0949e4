"""Exact inner-product threshold search by coordinate pruning (Teflioudi and Gemulla, 2016).

Vectors are bucketed by length (L2 norm). Within a bucket, a threshold on the inner product bounds
the angle to the query, which in turn bounds each coordinate of the normalized vector. For each of
the query's largest coordinates, its *focus*, the feasible values form a range in the bucket's
sorted list for that coordinate. Only vectors that fall within all of these ranges are scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from panelspark.llm.arrays import list_parts

FOCUS_COORDINATES = 4
BUCKET_ROWS, _LEAST_BUCKET_ROWS = 2048, 32
# A new bucket starts when the norm falls below this fraction of the current bucket's largest norm.
_BUCKET_NORM_RATIO = 0.9
# Bounds are widened by this margin, which far exceeds any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-7
_EXACT_DOUBLE_LIMIT = 2.0**52
# Approximate cost of scoring one pair on its own, relative to one entry of a matrix product.
_PAIR_COST = 16
# Maximum number of components gathered at a time when scoring individual pairs.
_GATHER_BATCH_SIZE = 1 << 16
NO_SCORE, MAX_SCORE = -(2**63), 2**63 - 1
_Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LabelledVectors:
    """Labelled vectors of equal dimension, whose ``values`` are integers stored as doubles."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def by_dimension(cls, rows: pa.Table, scale: float) -> Iterator[Self]:
        """Group vectors by dimension, without padding, and quantize to ``floor(scale * x)``."""
        values, offsets = list_parts(rows["embedding"])
        values = np.floor(values.to_numpy().astype(float) * scale)
        dimensions = np.diff(offsets)
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        for dimension in np.unique(dimensions):
            row_idx = np.flatnonzero(dimensions == dimension)
            yield cls(
                ids[row_idx],
                labels[row_idx],
                values[offsets[row_idx, None] + np.arange(dimension)],
            )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice) -> Self:
        return type(self)(self.ids[rows], self.labels[rows], self.values[rows])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.hypot.reduce(self.values, axis=1, initial=0.0)

    @cached_property
    def directions(self) -> np.ndarray:
        """The unit vectors; a zero vector stays zero."""
        return self.values / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """The indices of each vector's largest components by absolute value."""
        return np.argsort(-np.abs(self.values), axis=1)[:, :FOCUS_COORDINATES].copy()


class LengthBucket:
    """Vectors of similar norm, with a lazily built sorted list for each queried coordinate."""

    def __init__(self, rows: LabelledVectors):
        self.rows = rows
        self._lists = {}

    def candidates(
        self, queries: LabelledVectors, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-row mask of pairs whose norm and focus bounds allow the threshold."""
        norms = self.rows.lengths
        norm_products = queries.lengths * np.where(
            thresholds > 0, norms.max(), norms.min()
        )
        # Inner products are integers, so subtracting 0.5 only matters for zero-norm vectors.
        min_cosines = (thresholds - 0.5) / np.maximum(
            norm_products, 0.25
        ) - _ROUNDING_TOLERANCE
        feasible = np.repeat(min_cosines[:, None] <= 1, len(self.rows), axis=1)
        max_angles = np.arccos(np.clip(min_cosines, -1, 1))
        is_bounded = (np.abs(min_cosines) <= 1)[:, None] & (
            queries.focus < self.rows.values.shape[1]
        )
        for coordinate in np.unique(queries.focus[is_bounded]):
            query_idx = np.flatnonzero(
                (is_bounded & (queries.focus == coordinate)).any(axis=1)
            )
            axis_angles = np.arccos(
                np.clip(queries.directions[query_idx, coordinate], -1, 1)
            )
            lower = (
                np.cos(np.minimum(axis_angles + max_angles[query_idx], np.pi))
                - _ROUNDING_TOLERANCE
            )
            upper = (
                np.cos(np.maximum(axis_angles - max_angles[query_idx], 0))
                + _ROUNDING_TOLERANCE
            )
            values, ranks = self._sorted_list(coordinate)
            start, stop = np.searchsorted(values, [lower, upper]).astype(np.int16)[
                ..., None
            ]
            feasible[query_idx] &= (start <= ranks) & (ranks < stop)
        return feasible

    def verify(
        self, queries: LabelledVectors, candidates: np.ndarray, thresholds: np.ndarray
    ) -> _Matches:
        """Return query indices, row indices and exact scores of candidates meeting their threshold.

        Inner products that could lose precision as doubles are recomputed with arbitrary-precision
        integers. Those that overflow 64 bits are dropped.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            is_sparse = np.count_nonzero(candidates) * _PAIR_COST < candidates.size
            if (
                is_sparse
                or queries.lengths.max() * self.rows.lengths.max() > _EXACT_DOUBLE_LIMIT
            ):
                query_idx, row_idx, products = self._products_by_pair(
                    queries, candidates
                )
            else:
                query_idx, row_idx, products = self._products_by_block(
                    queries, candidates, thresholds
                )
            maybe_inexact = (
                queries.lengths[query_idx] * self.rows.lengths[row_idx]
                > _EXACT_DOUBLE_LIMIT
            )
        scores = np.where(maybe_inexact, 0, products).astype(np.int64)
        for pair_idx in np.flatnonzero(maybe_inexact):
            factors = zip(
                queries.values[query_idx[pair_idx]], self.rows.values[row_idx[pair_idx]]
            )
            exact_score = sum(int(x) * int(y) for x, y in factors)
            scores[pair_idx] = (
                exact_score if NO_SCORE < exact_score <= MAX_SCORE else NO_SCORE
            )
        is_match = (scores >= thresholds[query_idx]) & (scores != NO_SCORE)
        return query_idx[is_match], row_idx[is_match], scores[is_match]

    def _products_by_pair(
        self, queries: LabelledVectors, candidates: np.ndarray
    ) -> _Matches:
        """Score only the candidate pairs, so that every pruned pair reduces the cost."""
        (left, right), (query_idx, row_idx) = self._factors(queries), np.nonzero(
            candidates
        )
        products = np.empty(len(query_idx))
        batch_size = _GATHER_BATCH_SIZE // (left.shape[1] + 1) + 1
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = np.einsum(
                "pd,pd->p", left[query_idx[batch]], right[row_idx[batch]]
            )
        return query_idx, row_idx, products

    def _products_by_block(
        self, queries: LabelledVectors, candidates: np.ndarray, thresholds: np.ndarray
    ) -> _Matches:
        """Score with one matrix product, which is cheaper than gathering dense candidates."""
        left, right = self._factors(queries)
        products = left @ right.T
        query_idx, row_idx = np.nonzero(candidates & (products >= thresholds[:, None]))
        return query_idx, row_idx, products[query_idx, row_idx]

    def _factors(self, queries: LabelledVectors) -> tuple[np.ndarray, np.ndarray]:
        common_dim = min(queries.values.shape[1], self.rows.values.shape[1])
        return queries.values[:, :common_dim], self.rows.values[:, :common_dim]

    def _sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit vectors' values at ``coordinate``, ascending, and each row's rank."""
        if coordinate not in self._lists:
            values = self.rows.directions[:, coordinate]
            order = np.argsort(values)
            ranks = np.empty(len(values), np.int16)
            ranks[order] = np.arange(len(values))
            self._lists[coordinate] = values[order], ranks
        return self._lists[coordinate]


def iter_length_buckets(rows: LabelledVectors) -> Iterator[LengthBucket]:
    """Yield buckets by descending norm, so early matches raise the thresholds for later pruning."""
    order = np.argsort(-rows.lengths, kind="stable")
    negated_norms, start = -rows.lengths[order], 0
    while start < len(rows):
        num_similar = (
            np.searchsorted(
                negated_norms, _BUCKET_NORM_RATIO * negated_norms[start], "right"
            )
            - start
        )
        size = min(max(num_similar, _LEAST_BUCKET_ROWS), BUCKET_ROWS)
        yield LengthBucket(rows[order[start : start + size]])
        start += size
