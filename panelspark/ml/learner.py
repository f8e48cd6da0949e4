"""Shared infrastructure for learners, which train many models at once by grouping on a fit id.

A learner receives the training rows of many fits together, each tagged with its ``FIT_ID``. Every
pass is one aggregation grouped by that id, so a thousand fits need no more Spark jobs than one. The
fitted models form a table with one row per fit, and each task applies them to its own rows.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from panelspark.functions.numbers import finite
from panelspark.operators.balance import ensure_min_partitions
from panelspark.operators.batches import chunk_batches, group_indices_by_value
from panelspark.operators.bundles import Bundles
from panelspark.operators.columns import alias_columns, require_columns
from panelspark.operators.together import SharedResources
from panelspark.session import with_settings

FIT_ID = "_fit"
# Limit on broadcast parameters. Their size depends on the fits and settings, never on row count.
MAX_PARAMETER_BYTES = 256 << 20
# Rows passed to a model at once; small enough to keep its arrays in the CPU cache.
BLOCK_ROWS = 8_192
# Rows a task buffers before scoring, so each fit gets a large enough batch even with many fits.
_CHUNK_ROWS = 200_000
# Passes over cached samples are short and shuffle-free, so query planning dominates their cost.
_TRAINING_SQL_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.ui.explainMode": "simple",
}


class FitSpec(NamedTuple):
    """A model to fit: its seed, the indices of the features it ``uses``, and its row counts."""

    seed: int
    uses: Sequence[int]
    rows: int
    positives: int


class TrainingBlock(NamedTuple):
    """Training rows shared by the same ``fits``: ``x`` (features by rows) and 0/1 ``labels``."""

    fits: np.ndarray
    x: np.ndarray
    labels: np.ndarray


class PackedTrainingData(NamedTuple):
    """Training ``rows`` stored once for all fits.

    ``blocks`` splits a record batch into training blocks for the fits selected by a boolean mask.
    """

    rows: DataFrame | Bundles
    blocks: Callable[[pa.RecordBatch, np.ndarray], Iterator[TrainingBlock]]


@dataclass(frozen=True)
class TrainingSet:
    """Training data with one row per (fit, training example) pair.

    Each row has ``FIT_ID``, an index into ``fits``; a 0/1 ``_label``; ``_ticket``, a hash of its
    key; and the ``inputs``, finite doubles that are 0 for features the fit does not use.
    Concurrent learners reuse common intermediate results through ``shared``. When rows belong to
    many fits, sums are computed over the ``packed`` representation of the same data.
    """

    rows: DataFrame
    inputs: Sequence[str]
    fits: Sequence[FitSpec]
    packed: PackedTrainingData | None = None
    shared: SharedResources = field(default_factory=SharedResources, init=False)


@dataclass(frozen=True, eq=False)
class Models:
    """The binary classifiers fitted by one learner. Each field is an array indexed by fit."""

    def probabilities(self, fit: int, x: np.ndarray) -> np.ndarray:
        """Return one model's probability of label 1 for ``x`` of shape (features, rows)."""
        raise NotImplementedError

    def score(
        self, rows: DataFrame, inputs: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the probability of label 1, using the model identified by each row's ``FIT_ID``."""
        return with_scores(
            rows, inputs, [output_col], lambda fit, x: [self.probabilities(fit, x)]
        )

    def select(self, fits: Sequence[int]) -> Self:
        """Return the given subset of models, reindexed from 0."""
        return type(self)(
            **{name: values[list(fits)] for name, values in vars(self).items()}
        )

    def to_rows(self) -> pa.Table:
        """Serialize the models to an Arrow table with one row per fit."""
        return build_parameter_table(**vars(self))

    @classmethod
    def from_rows(cls, table: pa.Table) -> Self:
        """Deserialize the output of ``to_rows``, regardless of row order."""
        table = table.sort_by(FIT_ID).drop_columns(FIT_ID)
        return cls(
            **{
                name: _to_numpy(table[name].combine_chunks())
                for name in table.column_names
            }
        )


class Learner(Protocol):
    """Interface for training algorithms."""

    def fit(self, training: TrainingSet) -> Models:
        """Train one model per fit."""


# Learners by name.
Learners = Mapping[str, Learner]


def build_parameter_table(**parameters: np.ndarray | Sequence) -> pa.Table:
    """Build an Arrow table keyed by ``FIT_ID``. Extra parameter dimensions become nested lists."""
    columns = {name: _to_arrow(values) for name, values in parameters.items()}
    n_fits = len(next(iter(columns.values())))
    table = pa.table({FIT_ID: np.arange(n_fits, dtype=np.int32), **columns})
    return table.cast(pa.schema(map(_non_nullable_field, table.schema)))


def join_fit_parameters(
    rows: DataFrame, **parameters: np.ndarray | Sequence
) -> DataFrame:
    """Broadcast-join each fit's parameters onto its rows as flat arrays, without a shuffle."""
    for name, values in parameters.items():
        if isinstance(values, np.ndarray) and values.ndim > 2:
            parameters[name] = values.reshape(len(values), -1)
    table = build_parameter_table(**parameters)
    if table.nbytes > MAX_PARAMETER_BYTES:
        raise ValueError(
            f"{len(table)} models take {table.nbytes} bytes; fit fewer at once"
        )
    return rows.join(broadcast(rows.sparkSession.createDataFrame(table)), FIT_ID)


def sum_by_fit(
    training: TrainingSet,
    width: int,
    block_sum_fn: Callable[[TrainingBlock], np.ndarray],
    fit_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Return ``width`` totals per fit over all its rows, or zeros if ``fit_mask`` excludes it.

    Each task computes partial sums over its blocks, and a final aggregation combines them.
    """
    rows, iter_blocks = training.packed or _pack_one_fit_per_row(training)
    shape = (len(training.fits), width)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    fit_mask = np.ones(len(training.fits), bool) if fit_mask is None else fit_mask

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        with np.errstate(all="ignore"):
            for batch in batches:
                for block in iter_blocks(batch, fit_mask):
                    sums[block.fits] += block_sum_fn(block)
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "total": sums.take(indices)})

    partial_sums_df = rows.mapInArrow(
        sum_partition, "place long, total double"
    ).repartition(parallelism, "place")
    indices, values = partial_sums_df.groupBy("place").sum("total").toArrow().columns
    totals = np.zeros(shape)
    totals.put(indices.to_numpy(), values.to_numpy())
    return totals


def with_scores(
    rows: DataFrame,
    inputs: Sequence[str],
    output_cols: Sequence[str],
    score_fn: Callable[[int, np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Add score columns computed from each row's ``FIT_ID`` and inputs, without a shuffle."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_batches(batches, _CHUNK_ROWS):
            fits, *columns = (
                column.to_numpy() for column in pa.concat_arrays(chunk).flatten()
            )
            x = np.array(columns)
            scores = np.empty((len(output_cols), len(fits)))
            with np.errstate(all="ignore"):
                for fit, indices in group_indices_by_value(fits, BLOCK_ROWS):
                    scores[:, indices] = score_fn(fit, x.take(indices, axis=1))
            yield pa.StructArray.from_arrays(list(scores), output_cols)

    # Marked non-deterministic only to stop Spark from duplicating the UDF and scoring rows twice.
    schema = StructType([StructField(name, DoubleType()) for name in output_cols])
    scores_struct = arrow_udf(score, schema).asNondeterministic()(
        struct(FIT_ID, *inputs)
    )
    columns = {name: col("_scores")[name] for name in output_cols}
    return (
        rows.withColumn("_scores", scores_struct).withColumns(columns).drop("_scores")
    )


def with_sql_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL, which builds long expressions faster than ``Column``."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def in_steps(rows: DataFrame, steps: Iterable[str]) -> DataFrame:
    """Chain queries that each select ``FROM previous``. ``rows`` must not itself be cached.

    The queries are nested into one statement, so Spark analyses it once instead of after each step.
    """
    query = "SELECT * FROM {rows}"
    for step in steps:
        query = step.replace("FROM previous", f"FROM ({query})")
    return rows.sparkSession.sql(query, rows=rows)


def replicate_rows(
    rows: DataFrame, output_col: str, values: Iterable[int]
) -> DataFrame:
    """Replicate each row once per value, storing the value in ``output_col``.

    Even with a single value, this differs from adding a literal. A join on the column stays a hash
    join, and downstream operators get their own method in Spark's generated code, which keeps long
    expressions within the JVM's method size limit for compilation.
    """
    return with_sql_columns(
        rows, {output_col: f"explode(array({', '.join(map(str, values))}))"}
    )


def derive_fit_seed(seed: int, part: int = 0, fold: int | None = None) -> int:
    """Derive a per-fit seed that is independent of the other fits trained in the same passes."""
    return zlib.crc32(f"{seed} {part} {fold}".encode())


def model_inputs(rows: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return the features as model input columns, keyed by aliases that need no SQL quoting."""
    require_columns(rows, features, "rows of a model")
    return {f"_x{i}": model_input(name) for i, name in enumerate(features)}


def build_single_training_set(
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    seed: int,
    keep: Sequence[str] = (),
) -> TrainingSet:
    """Build a single-fit training set from all materialized ``rows`` and their ``label``."""
    counts = dict(rows.groupBy(binary_label_or_null("label")).count().collect())
    validate_label_counts(counts, 1, "label")
    inputs = model_inputs(rows, features)
    metadata_cols = {"_label": binary_label_or_null("label"), "_ticket": xxhash64(*key)}
    fit = FitSpec(
        derive_fit_seed(seed), range(len(inputs)), counts[0] + counts[1], counts[1]
    )
    examples_df = ensure_min_partitions(
        rows.select(*keep, *alias_columns(inputs | metadata_cols))
    )
    return TrainingSet(replicate_rows(examples_df, FIT_ID, [0]), list(inputs), [fit])


def fit_single_model(
    learner: Learner,
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    seed: int,
) -> Models:
    """Fit one model, identical to a stack's final model for the same seed and rows."""
    return learner.fit(build_single_training_set(rows, key, features, seed))


def score_single_model(
    model: Models, rows: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add the probability of label 1 predicted by a single model."""
    inputs = model_inputs(rows, features)
    scored_df = model.score(
        replicate_rows(rows.withColumns(inputs), FIT_ID, [0]), list(inputs), output_col
    )
    return scored_df.drop(FIT_ID, *inputs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows from materialized tables for multiple passes, and unpersist them on exit.

    The rows must be partitioned by fit. The first pass populates the cache, and lost partitions
    are recomputed deterministically.
    """
    rows = with_settings(rows, _TRAINING_SQL_CONF).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def binary_label_or_null(label_col: str) -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    return when(col(label_col).cast("double").isin(0, 1), col(label_col).cast("int"))


def validate_label_counts(
    counts: Mapping[int | None, int], min_count: int, label_col: str
) -> None:
    """Raise unless every row has a 0/1 label and each class has at least ``min_count`` rows.

    ``counts`` holds the row counts grouped by ``binary_label_or_null``.
    """
    if counts.get(None):
        raise ValueError(f"{label_col} must be 0 or 1 on all training rows")
    n_negative = counts.get(0, 0)
    n_positive = counts.get(1, 0)
    if min(n_negative, n_positive) < min_count:
        raise ValueError(
            f"training needs at least {min_count} rows of each label, but "
            f"{label_col} has {n_negative} of 0 and {n_positive} of 1"
        )


def model_input(name: str) -> Column:
    """Cast a feature to an unscaled double, replacing null, NaN and infinity with 0."""
    return coalesce(finite(col(name).cast("double")), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert a column of log-odds to probabilities."""
    return 1 / (1 + exp(-log_odds))


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert an array of log-odds to probabilities; the NumPy equivalent of ``sigmoid``."""
    return 1 / (1 + np.exp(-log_odds))


def _pack_one_fit_per_row(training: TrainingSet) -> PackedTrainingData:
    def iter_blocks(
        batch: pa.RecordBatch, fit_mask: np.ndarray
    ) -> Iterator[TrainingBlock]:
        fits, labels, *columns = (column.to_numpy() for column in batch.columns)
        x = np.array(columns)
        for fit, indices in group_indices_by_value(fits, BLOCK_ROWS):
            if fit_mask[fit]:
                yield TrainingBlock(
                    np.array([fit]), x.take(indices, axis=1), labels[indices]
                )

    return PackedTrainingData(
        training.rows.select(FIT_ID, "_label", *training.inputs), iter_blocks
    )


def _to_arrow(values: np.ndarray | Sequence) -> pa.Array:
    if not isinstance(values, np.ndarray) or values.ndim == 1:
        return pa.array(values)
    elements = _to_arrow(values.reshape(-1, *values.shape[2:]))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, elements)


def _non_nullable_field(column: pa.Field) -> pa.Field:
    """Recursively mark a field as non-nullable, so expressions that use it skip null checks."""
    if pa.types.is_list(column.type):
        column = column.with_type(
            pa.list_(_non_nullable_field(column.type.value_field))
        )
    return column.with_nullable(False)


def _to_numpy(values: pa.Array) -> np.ndarray:
    if not pa.types.is_list(values.type):
        return values.to_numpy()
    elements = _to_numpy(values.flatten())
    return elements.reshape(len(values), -1, *elements.shape[1:])
