"""Random forest and gradient-boosted tree learners that train all fits at once.

Both train on a seeded sample of at most ``max_rows`` labelled rows per fit, and score every row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from panelspark.ml.binning import BIN_BITS, Bins, binned_sample
from panelspark.ml.growing import CountingGrower, TreeGrower, amount, traverse_trees
from panelspark.ml.learner import (
    FIT_ID,
    FitSpec,
    Models,
    TrainingSet,
    cached,
    expit,
    replicate_rows,
    join_fit_parameters,
    sigmoid,
    with_sql_columns,
)
from panelspark.ml.sampling import SAMPLED_ROWS

# Number of random feature subsets that a forest's nodes choose from.
_FEATURE_DRAWS = 128
# Maximum number of tree traversal steps per codegen method; see ``replicate_rows``.
_STEPS_PER_METHOD = 12


@dataclass(frozen=True, eq=False)
class TreeModels(Models):
    """The bin ``edges``, and each tree's ``splits`` and leaf values (``leaves``)."""

    edges: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    @property
    def bins(self) -> Bins:
        """The feature bins that the splits refer to."""
        return Bins(self.edges)

    @property
    def trees(self) -> int:
        """The number of trees per fit."""
        return self.leaves.shape[1]

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.leaves.shape[2].bit_length() - 1

    def leaf_sums(self, fit: int, x: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values over the fit's trees; ``x`` has shape (inputs, rows).

        Split decisions are bit-packed (1 for the right branch), so each byte processes eight rows.
        """
        edges = np.append(self.edges[fit], np.full((len(x), 1), np.inf), axis=1)
        above_edge = np.packbits(x[:, None] > edges[:, :, None], axis=2)
        node_decisions = above_edge[np.divmod(self.splits[fit].T, 2**BIN_BITS)]
        leaf_indices = np.zeros(
            (self.trees, x.shape[1]), np.min_scalar_type(2**self.depth - 1)
        )
        path = []
        for level in range(self.depth):
            decisions = node_decisions[2**level : 2 ** (level + 1)]
            for went_right in path:
                half = len(decisions) // 2
                decisions = (
                    decisions[:half] & ~went_right | decisions[half:] & went_right
                )
            path.append(decisions[0])
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(decisions[0], axis=1, count=x.shape[1])
        leaves = self.leaves[fit].astype(float)
        if self.depth <= 4 and self.trees % 2 == 0:
            # The leaf indices of two shallow trees fit in one byte, so each pair needs only one lookup.
            leaves = (leaves[::2, :, None] + leaves[1::2, None, :]).reshape(
                self.trees // 2, -1
            )
            leaf_indices = leaf_indices[::2] * 2**self.depth + leaf_indices[1::2]
        total = np.zeros(x.shape[1])
        for values, indices in zip(leaves, leaf_indices):
            total += values.take(indices, mode="clip")
        return total

    def _with_leaves(
        self, rows: DataFrame, start_trees: Sequence[int], count: int
    ) -> DataFrame:
        """Replicate rows per start tree, adding the leaf sum of ``count`` trees from there as ``_value``."""
        roots = {f"_node{i}": f"(_first + {i << self.depth})" for i in range(count)}
        rows = replicate_rows(
            rows, "_first", (start << self.depth for start in start_trees)
        )
        leaf_exprs = (
            f"_leaves[{root} | ({node} ^ {2**self.depth})]"
            for node, root in roots.items()
        )
        sum_expr = " + ".join(f"double({leaf})" for leaf in leaf_exprs)
        rows = traverse_trees(rows, self.bins, self.depth, roots)
        return with_sql_columns(rows, {"_value": sum_expr}).drop("_first", *roots)


@dataclass(frozen=True, eq=False)
class ForestModels(TreeModels):
    """Random forests that predict the fraction of label 1 in a row's leaf, averaged over the trees."""

    def probabilities(self, fit: int, x: np.ndarray) -> np.ndarray:
        return self.leaf_sums(fit, x) / self.trees


@dataclass(frozen=True)
class Forest:
    """Random forest (Breiman, 2001) that splits by Gini impurity on sqrt(n) of the n features.

    Features are chosen at random for each split. Every fit grows its own ``trees`` in ``depth``
    passes over the samples. Each tree's bootstrap is drawn by hash, with replacement, from the
    fit's sample, and has ``rows_per_tree`` rows, capped at the sample size.
    """

    trees: int = 200
    depth: int = 4
    max_rows: int = SAMPLED_ROWS
    rows_per_tree: int = 128
    bins: int = 16
    min_leaf_rows: int = 2

    def fit(self, training: TrainingSet) -> ForestModels:
        feature_subsets = [_sample_feature_subsets(fit) for fit in training.fits]
        shape = self.trees, self.depth, min(self.rows_per_tree, self.max_rows)
        with binned_sample(training, self.bins, self.max_rows) as (bins, sample_df):
            grower = CountingGrower(bins, *shape, feature_subsets, self.min_leaf_rows)
            # Collect each sample into arrays so that every tree can draw from it by index.
            fields = ["_amount", *bins.columns]
            sorted_rows = sort_array(collect_list(struct("_place", *fields))).alias(
                "_rows"
            )
            rows = (
                with_sql_columns(sample_df, {"_amount": grower.tally("_label")})
                .groupBy(FIT_ID)
                .agg(sorted_rows)
            )
            arrays_df = rows.select(FIT_ID, *(f"_rows.{name}" for name in fields))
            with cached(
                join_fit_parameters(
                    arrays_df, _seed=[fit.seed for fit in training.fits]
                )
            ) as arrays_df:
                splits, positives, leaf_sizes = grower.grow(
                    self._bootstraps(arrays_df, fields)
                )
        return ForestModels(bins.edges, splits, positives / np.maximum(leaf_sizes, 1))

    def _bootstraps(self, arrays_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Return one row per ``_tree`` and bootstrap draw, with the sampled element of each array."""
        num_draws_expr = f"least(size(_amount), {self.rows_per_tree})"
        draws_df = (
            arrays_df.selectExpr(
                "*", f"explode(sequence(0, {self.trees - 1})) AS _tree"
            )
            .selectExpr("*", f"explode(sequence(1, {num_draws_expr})) AS _draw")
            .selectExpr("*", "pmod(hash(_seed, _tree, _draw), size(_amount)) AS _place")
        )
        return with_sql_columns(draws_df, {name: f"{name}[_place]" for name in fields})


@dataclass(frozen=True, eq=False)
class BoostedModels(TreeModels):
    """Boosted trees with log-odds of ``base`` plus one leaf per tree; ``covers`` are the leaf Hessians."""

    covers: np.ndarray
    base: np.ndarray

    def probabilities(self, fit: int, x: np.ndarray) -> np.ndarray:
        return expit(self.base[fit] + self.leaf_sums(fit, x))

    def with_log_odds(self, binned_df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds to binned rows. There are few trees, so no shuffle is needed."""
        rows = join_fit_parameters(
            binned_df, _sum=self.base, _splits=self.splits, _leaves=self.leaves
        )
        trees_per_method = max(_STEPS_PER_METHOD // self.depth, 1)
        for start in range(0, self.trees, trees_per_method):
            rows = self._with_leaves(
                rows, [start], min(trees_per_method, self.trees - start)
            )
            rows = with_sql_columns(rows, {"_sum": "_sum + _value"})
        return rows.withColumn(output_col, col("_sum")).drop(
            "_sum", "_value", "_splits", "_leaves"
        )


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with log loss (Friedman, Hastie and Tibshirani, 2000).

    Each leaf adds ``learning_rate * gradient / (hessian + penalty)`` to the log-odds. Each of the
    ``trees`` boosting rounds caches the gradients at the rows' current margins and makes ``depth``
    passes over them.
    """

    trees: int = 6
    depth: int = 4
    learning_rate: float = 0.6
    max_rows: int = SAMPLED_ROWS
    bins: int = 16
    penalty: float = 1.0
    min_leaf_weight: float = 1.0

    def fit(self, training: TrainingSet) -> BoostedModels:
        with binned_sample(training, self.bins, self.max_rows) as (bins, sample_df):
            return self._boost(sample_df, bins, training.fits)

    def _boost(
        self, sample_df: DataFrame, bins: Bins, fits: Sequence[FitSpec]
    ) -> BoostedModels:
        feature_subsets = [[list(fit.uses)] for fit in fits]
        regularisation = (self.min_leaf_weight, self.penalty)
        grower = TreeGrower(
            bins, 1, self.depth, self.max_rows, feature_subsets, *regularisation
        )
        # Preallocate untrained trees with zero-valued leaves so all rounds reuse the same compiled code.
        splits = grower.unsplit().repeat(self.trees, axis=1)
        leaves, covers = np.zeros((2, *splits.shape), np.float32)
        base_log_odds = np.log(
            [fit.positives / (fit.rows - fit.positives) for fit in fits]
        )
        models = BoostedModels(bins.edges, splits, leaves, covers, base_log_odds)

        grad_hess_expr = (
            f"{amount('_label - _proba', '_proba * (1 - _proba)')} AS _amount"
        )
        for tree in range(self.trees):
            rows = models.with_log_odds(sample_df, "_margin")
            rows = rows.withColumn("_proba", sigmoid(col("_margin")))
            with cached(
                rows.selectExpr(FIT_ID, "0 AS _tree", grad_hess_expr, *bins.columns)
            ) as rows:
                splits[:, [tree]], gradients, hessians = grower.grow(rows)
            steps = gradients / np.where(hessians > 0, hessians + self.penalty, 1)
            leaves[:, [tree]], covers[:, [tree]] = self.learning_rate * steps, hessians
        return models


def _sample_feature_subsets(fit: FitSpec) -> list[list[int]]:
    feature_indices = np.tile(fit.uses, (_FEATURE_DRAWS, 1))
    shuffled = np.random.default_rng(fit.seed).permuted(feature_indices, axis=1)
    return shuffled[:, : math.isqrt(len(fit.uses))].tolist()
