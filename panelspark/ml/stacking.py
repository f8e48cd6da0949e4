"""Stacked generalisation (Wolpert, 1992), training many stacks in shared passes over the data.

Base learners produce out-of-fold scores for each training row using inner cross-validation. A
logistic meta learner combines those scores with the original features, and the base learners in
the final stack are refitted on all folds.

Rows are stored once, however many fits use them. A small ``FitAssignments`` lookup gives the label,
features and rows of each fit. Tasks apply it to whole batches, while sampling uses a join.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from panelspark.ml.bayes import GaussianBayes
from panelspark.ml.learner import (
    FIT_ID,
    FitSpec,
    Learners,
    Models,
    PackedTrainingData,
    TrainingSet,
    derive_fit_seed,
    build_parameter_table,
    replicate_rows,
    binary_label_or_null,
    model_inputs,
    validate_label_counts,
    with_scores,
)
from panelspark.ml.logistic import Logistic, LogisticModels
from panelspark.ml.roster import FitAssignments
from panelspark.ml.trees import Boosting, Forest
from panelspark.operators.balance import sort_partition_settings, ensure_min_partitions
from panelspark.operators.bundles import Bundles, bundle
from panelspark.operators.columns import alias_columns
from panelspark.operators.stratify import Stratification, fold_columns
from panelspark.operators.together import run_concurrently
from panelspark.session import (
    HUGE_METHOD_SETTINGS,
    row_bounded_batch_settings,
    with_settings,
)
from panelspark.sources.workspace import materialize, scratch_space

INNER_FOLDS = 5
BASE_LEARNERS: Learners = {
    "logistic": Logistic(),
    "forest": Forest(),
    "boosted": Boosting(),
    "bayes": GaussianBayes(),
}
# The base probabilities are so predictive that about four steps suffice without a pilot sample.
META_LEARNER = Logistic(pilot_steps=0)
# The inner fold held out by each fit of a stack. The last fit uses all folds and is the final model.
_HELD_OUT_FOLDS = (*range(INNER_FOLDS), None)
# Up to this many plans, recomputing roles for sampling is cheaper than materialising the rows again.
_SMALL_PLAN_COUNT = 2


@dataclass(frozen=True)
class BaseEnsemble:
    """The fitted models of each base learner, all covering the same fits."""

    features: list[str]
    models: dict[str, Models]

    @property
    def columns(self) -> list[str]:
        """The names of the probability columns, one per learner."""
        return [f"p_{name}" for name in self.models]

    def probabilities(self, fit: int, x: np.ndarray) -> list[np.ndarray]:
        """Return each learner's probability of label 1 for one fit; ``x`` has shape (inputs, rows)."""
        return [models.probabilities(fit, x) for models in self.models.values()]

    def score(self, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Add each learner's probability of label 1, using the fit given by the row's ``FIT_ID``."""
        return with_scores(rows, inputs, self.columns, self.probabilities)

    def select(self, fits: Sequence[int]) -> Self:
        """Return an ensemble of only the given fits, reindexed from 0."""
        return type(self)(
            self.features,
            {name: models.select(fits) for name, models in self.models.items()},
        )


@dataclass(frozen=True)
class StackedModels:
    """Fitted stacks. The ``meta`` models take the base probabilities followed by the features."""

    base: BaseEnsemble
    meta: LogisticModels

    def probabilities(self, stack: int, x: np.ndarray) -> list[np.ndarray]:
        """Return one stack's base probabilities, followed by its meta model's probability."""
        base_probs = self.base.probabilities(stack, x)
        return [
            *base_probs,
            self.meta.probabilities(stack, np.vstack([*base_probs, x])),
        ]

    def score(self, rows: DataFrame, stack: Column | None = None) -> DataFrame:
        """Add the base probabilities and the stacked probability, ``proba``.

        ``stack`` is the index of the stack that scores each row, and defaults to the first stack.
        """
        inputs = model_inputs(rows, self.base.features)
        assigned_df = (
            replicate_rows(rows, FIT_ID, [0])
            if stack is None
            else rows.withColumn(FIT_ID, stack)
        )
        score_cols = [*self.base.columns, "proba"]
        scored_df = with_scores(
            assigned_df.withColumns(inputs),
            list(inputs),
            score_cols,
            self.probabilities,
        )
        return scored_df.drop(FIT_ID, *inputs)


@dataclass(frozen=True)
class StackPlan:
    """A group of stacks that share features, label and seed but train on different parts of the data.

    ``part`` names a low-cardinality integer column. ``trainings`` has one entry per stack, mapping
    the part it is meant to score to the parts it trains on. The default is a single stack trained
    on all rows.
    """

    features: Sequence[str]
    label: str
    seed: int
    part: str | None = None
    trainings: Mapping[int, Sequence[int]] = field(default_factory=lambda: {0: [0]})

    def part_column(self) -> Column:
        """Return each row's part as an integer column, or 0 if ``part`` is not set."""
        return col(self.part).cast("int") if self.part else lit(0)


def leave_one_out_splits(parts: int) -> dict[int, list[int]]:
    """Return cross-validation splits that map each held-out part to all the other parts."""
    return {
        part: [other for other in range(parts) if other != part]
        for part in range(parts)
    }


def require_trainable(rows: DataFrame, plans: Sequence[StackPlan]) -> None:
    """Raise unless every stack has at least five training rows per label and no invalid labels."""
    part_labels = [
        array(plan.part_column(), binary_label_or_null(plan.label)) for plan in plans
    ]
    counts = (
        rows.select(posexplode(array(*part_labels)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    for plan_index, plan in enumerate(plans):
        for train_parts in plan.trainings.values():
            label_counts = Counter()
            for pos, (part, label), count in counts:
                label_counts[label] += count * (
                    pos == plan_index and part in train_parts
                )
            validate_label_counts(label_counts, INNER_FOLDS, plan.label)


def fit_stacks(
    rows: DataFrame,
    key: Sequence[str],
    plans: Sequence[StackPlan],
    learners: Learners = BASE_LEARNERS,
) -> StackedModels:
    """Fit the stacks of all plans, in the order of their ``trainings``; ``rows`` should be materialised.

    The number of Spark jobs does not grow with the number of stacks. Every stack accepts the
    features of all plans, but features outside its own plan are masked out of its fits.
    """
    with scratch_space():
        stacks, _ = fit_stacks_with_bundles(rows, key, plans, learners)
    return stacks


def fit_stacks_with_bundles(
    rows: DataFrame,
    key: Sequence[str],
    plans: Sequence[StackPlan],
    learners: Learners,
    keep: Sequence[str] = (),
) -> tuple[StackedModels, Bundles]:
    """Like ``fit_stacks``, but also return the bundled rows with their inputs and ``keep`` columns."""
    require_trainable(rows, plans)
    schedule = TrainingSchedule.of(
        rows, key, plans, _inner_fold_columns(rows, key, plans), _HELD_OUT_FOLDS, keep
    )
    with scratch_space():
        base = fit_base_ensemble(schedule.training(), schedule.features, learners)
        meta = META_LEARNER.fit(schedule.meta_training(base))
    return StackedModels(base.select(schedule.roster.refits), meta), Bundles(
        schedule.bundles.stored
    )


@dataclass(frozen=True)
class TrainingSchedule:
    """The split of ``cases`` into training and held-out rows for each fit of a set of stacks.

    Full passes over the data read the same rows from ``bundles``.
    """

    features: list[str]
    fits: list[FitSpec]
    cases: DataFrame
    bundles: Bundles
    roster: FitAssignments

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        plans: Sequence[StackPlan],
        folds: Sequence[Column],
        held_out_folds: Sequence[int | None],
        keep: Sequence[str] = (),
    ) -> Self:
        """Materialise the rows with each plan's fold. Each stack gets one fit per ``held_out_folds`` entry."""
        features = list(dict.fromkeys(name for plan in plans for name in plan.features))
        parts = sorted(
            {
                part
                for plan in plans
                for train_parts in plan.trainings.values()
                for part in train_parts
            }
        )

        def encode_role(plan: StackPlan, fold: Column) -> Column:
            # Parts that no stack trains on get position 0.
            cell = array_position(lit(parts), plan.part_column()) * INNER_FOLDS + fold
            return coalesce(cell * 2 + binary_label_or_null(plan.label), lit(0)).cast(
                "int"
            )

        roles = {
            f"_role{i}": encode_role(plan, fold)
            for i, (plan, fold) in enumerate(zip(plans, folds))
        }
        inputs = model_inputs(rows, features)
        columns = alias_columns(inputs | roles | {"_ticket": xxhash64(*key)})
        cases_df = ensure_min_partitions(rows).select(*keep, *columns)
        if len(plans) > _SMALL_PLAN_COUNT:
            cases_df = materialize(cases_df, "cases", HUGE_METHOD_SETTINGS)
        else:
            cases_df = with_settings(cases_df, HUGE_METHOD_SETTINGS)
        bundle_input_df = with_settings(
            cases_df,
            sort_partition_settings(rows)
            | row_bounded_batch_settings(rows.sparkSession),
        )
        training_cols = ["_ticket", *inputs, *roles]
        full_bundles = bundle(
            bundle_input_df.select(*training_cols, *keep), "bundled_cases", codec="lz4"
        )
        bundles = Bundles(full_bundles.stored, range(len(training_cols)))
        cell_part, cell_fold = np.divmod(
            np.arange((len(parts) + 1) * INNER_FOLDS), INNER_FOLDS
        )
        counts = _count_rows_by_role(bundles, list(roles), len(cell_part))

        fits, entries = [], []
        for plan_index, plan in enumerate(plans):
            feature_indices = [features.index(name) for name in plan.features]
            for scored_part, train_parts in plan.trainings.items():
                stack_cells = np.isin(
                    cell_part, [parts.index(part) + 1 for part in train_parts]
                )
                for fold in held_out_folds:
                    held_out_cells = stack_cells & (
                        cell_fold == (-1 if fold is None else fold)
                    )
                    negatives, positives = (
                        counts[plan_index, stack_cells & ~held_out_cells]
                        .sum(axis=0)
                        .tolist()
                    )
                    fits.append(
                        FitSpec(
                            derive_fit_seed(plan.seed, scored_part, fold),
                            feature_indices,
                            negatives + positives,
                            positives,
                        )
                    )
                    entries.append(
                        (plan_index, stack_cells & ~held_out_cells, held_out_cells)
                    )
        masks = np.array(
            [[name in plan.features for name in features] for plan in plans]
        )
        per_fit_arrays = map(np.array, zip(*entries))
        assignments = FitAssignments(
            list(inputs), list(roles), masks, *per_fit_arrays, len(held_out_folds)
        )
        return cls(features, fits, cases_df, bundles, assignments)

    @property
    def inputs(self) -> list[str]:
        """The names of the columns that hold the features."""
        return self.roster.inputs

    def training(self) -> TrainingSet:
        """Build the training set for the base learners."""
        assignments = self.roster
        packed = PackedTrainingData(self.bundles, assignments.base_blocks)
        return TrainingSet(
            self._paired(assignments.teaching), self.inputs, self.fits, packed
        )

    def meta_training(self, base: BaseEnsemble) -> TrainingSet:
        """Build the meta learner's training set, materialising each stack's out-of-fold scores."""
        assignments = self.roster
        inputs = [*base.columns, *self.inputs]

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return assignments.with_left_out_scores(
                batch, base.probabilities, len(base.models)
            )

        def to_meta_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from assignments.meta_rows(batch, inputs)

        scored_bundles = bundle(self.bundles, "out_of_fold", score_batch)
        input_schema = ", ".join(f"`{name}` double" for name in inputs)
        rows = scored_bundles.mapInArrow(
            to_meta_rows, f"{FIT_ID} int, _label int, _ticket long, {input_schema}"
        )
        fits = [self.fits[fit] for fit in assignments.refits]
        return TrainingSet(
            rows,
            inputs,
            fits,
            PackedTrainingData(scored_bundles, assignments.meta_blocks),
        )

    def _paired(self, cell_masks: np.ndarray) -> DataFrame:
        """Join each row to every fit whose entry in ``cell_masks`` includes the row's cell."""
        assignments = self.roster
        cells_by_fit = [np.flatnonzero(mask).astype(np.int32) for mask in cell_masks]
        plans = assignments.plans.astype(np.int32)
        fit_lookup = build_parameter_table(
            _plan=plans, _cell=cells_by_fit, _mask=assignments.masks[plans]
        )
        fit_lookup = self.cases.sparkSession.createDataFrame(fit_lookup).withColumn(
            "_cell", explode("_cell")
        )
        roles = posexplode(array(*assignments.roles)).alias("_plan", "_role")
        decoded_role = {
            "_cell": shiftright("_role", 1),
            "_label": col("_role").bitwiseAND(1),
        }
        masked_inputs = {
            name: expr(f"if(_mask[{i}], {name}, 0D)")
            for i, name in enumerate(self.inputs)
            if not assignments.masks[:, i].all()
        }
        return (
            self.cases.select("*", roles)
            .drop(*assignments.roles)
            .withColumns(decoded_role)
            .join(broadcast(fit_lookup), ["_plan", "_cell"])
            .withColumns(masked_inputs)
        )


def fit_base_ensemble(
    training: TrainingSet, features: Sequence[str], learners: Learners
) -> BaseEnsemble:
    """Fit all learners concurrently, so each one's jobs use the idle time between the others' passes."""
    spark = training.rows.sparkSession
    models = run_concurrently(
        spark, (partial(learner.fit, training) for learner in learners.values())
    )
    return BaseEnsemble(list(features), dict(zip(learners, models)))


def _count_rows_by_role(
    bundles: Bundles, role_cols: Sequence[str], num_cells: int
) -> np.ndarray:
    """Count rows by plan, cell and label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros((len(role_cols), 2 * num_cells), np.int64)
        for batch in batches:
            partition_counts += [
                np.bincount(batch[name].to_numpy(), minlength=2 * num_cells)
                for name in role_cols
            ]
        indices = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"place": indices, "rows": partition_counts.take(indices)}
        )

    counts = np.zeros((len(role_cols), num_cells, 2), np.int64)
    partial_counts_df = bundles.mapInArrow(count_partition, "place long, rows long")
    for index, count in partial_counts_df.groupBy("place").sum("rows").collect():
        counts.put(index, count)
    return counts


def _inner_fold_columns(
    rows: DataFrame, key: Sequence[str], plans: Sequence[StackPlan]
) -> list[Column]:
    """Return one inner fold column per plan, stratified by label within each part."""
    stratifications = {
        plan_index: Stratification(
            plan.part_column() * 2 + binary_label_or_null(plan.label),
            f"inner {plan.seed}",
        )
        for plan_index, plan in enumerate(plans)
    }
    folds = fold_columns(rows, key, stratifications, INNER_FOLDS).values()
    # Offset the folds by part so that the remainder rows of all parts do not land in the same fold.
    return [
        pmod(fold + plan.part_column(), INNER_FOLDS) for fold, plan in zip(folds, plans)
    ]
