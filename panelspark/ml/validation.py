"""Holdout evaluation and cross-validation on a materialized feature matrix."""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, get, lit, posexplode
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from panelspark.ml.experiment_log import ExperimentLog
from panelspark.ml.learner import (
    BLOCK_ROWS,
    FIT_ID,
    Learners,
    binary_label_or_null,
    model_inputs,
)
from panelspark.ml.stacking import (
    BASE_LEARNERS,
    TrainingSchedule,
    StackPlan,
    fit_base_ensemble,
    fit_stacks_with_bundles,
    leave_one_out_splits,
    require_trainable,
)
from panelspark.operators.balance import ensure_min_partitions
from panelspark.operators.batches import group_indices_by_value
from panelspark.operators.columns import unpivot_records
from panelspark.operators.roc_areas import metrics_of_large_groups
from panelspark.operators.stratify import Stratification, fold_columns, holdout_column
from panelspark.session import HUGE_METHOD_SETTINGS
from panelspark.sources.workspace import materialize, new_folder_path, scratch_space

FOLDS = 5
TEST_FRACTION = Fraction(3, 10)
# Runs trained in the same passes over the data: 100 stacks, or 600 fits per learner. This limits
# how many models are held and broadcast at once, and how much work an interruption can lose.
RUNS_PER_BATCH = 20


class Experiment(NamedTuple):
    """The feature columns and label column of an experiment."""

    features: Sequence[str]
    label: str = "label"


def with_holdout(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Add an ``is_test`` column that marks a 30% test set, stratified by ``label``."""
    is_test = holdout_column(df, key, Stratification(col("label"), seed), TEST_FRACTION)
    return df.withColumn("is_test", is_test)


def holdout_plan(features: Sequence[str], seed: int) -> StackPlan:
    """Plan one stack that fits on the ``with_holdout`` training set and scores the test set."""
    return StackPlan(features, "label", seed, "is_test", {1: [0]})


def score_held_out_rows(
    df: DataFrame,
    key: Sequence[str],
    plans: Sequence[StackPlan],
    learners: Learners = BASE_LEARNERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit the stacks of all plans together and score their held-out rows.

    Each scored row appears once per ``plan`` index, with its ``part``, its ``actual`` label, the
    stack's ``proba``, and each base learner's ``p_<learner>``. Rows are read once for all plans,
    from the bundles used for training. The result is not materialized, so callers can persist
    only the columns they need.
    """
    id_counter, plan_columns = count(), {}
    stack_ids = [{part: next(id_counter) for part in plan.trainings} for plan in plans]
    for plan_id, plan in enumerate(plans):
        plan_columns |= {
            f"_part{plan_id}": plan.part_column(),
            f"_actual{plan_id}": binary_label_or_null(plan.label),
        }
    passthrough_columns = [*keep, *plan_columns]
    stacks, bundles = fit_stacks_with_bundles(
        df.withColumns(plan_columns), key, plans, learners, passthrough_columns
    )
    inputs = model_inputs(df, stacks.base.features)
    metadata_fields = [
        StructField(name, IntegerType()) for name in ("plan", "part", "actual")
    ]
    score_fields = [
        StructField(name, DoubleType()) for name in ("proba", *stacks.base.columns)
    ]
    schema = StructType([*df.select(*keep).schema, *metadata_fields, *score_fields])
    features = list(inputs)

    def score_plan(
        batch: pa.RecordBatch, x: np.ndarray, plan_id: int
    ) -> Iterator[pa.RecordBatch]:
        parts = batch[f"_part{plan_id}"]
        valid_indices = np.flatnonzero(parts.is_valid())
        for part, part_indices in group_indices_by_value(
            parts.drop_null().to_numpy(), BLOCK_ROWS
        ):
            if part in stack_ids[plan_id]:
                row_indices = valid_indices[part_indices]
                with np.errstate(all="ignore"):
                    *base_probas, proba = stacks.probabilities(
                        stack_ids[plan_id][part], x.take(row_indices, axis=1)
                    )
                *passthrough_arrays, actual = (
                    batch.select([*keep, f"_actual{plan_id}"]).take(row_indices).columns
                )
                id_arrays = (
                    np.full(len(row_indices), value, np.int32)
                    for value in (plan_id, part)
                )
                yield pa.record_batch(
                    [*passthrough_arrays, *id_arrays, actual, proba, *base_probas],
                    schema.names,
                )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([batch[name].to_numpy() for name in features])
            for plan_id in range(len(stack_ids)):
                yield from score_plan(batch, x, plan_id)

    return bundles.mapInArrow(score_batches, schema)


def held_out_metrics(
    scores: DataFrame, by: str, ties_positive: bool = False
) -> DataFrame:
    """Compute metrics from ``actual`` and ``proba``, grouped by a low-cardinality int column."""
    materialized_df = materialize(
        scores.select(by, "actual", "proba"), "held_out_scores"
    )
    return metrics_of_large_groups(materialized_df, by, ties_positive)


def metrics_by_learner(
    scores: DataFrame, score_columns: Mapping[str, str]
) -> DataFrame:
    """Compute holdout metrics per ``learner``; ``score_columns`` maps learners to column names."""
    exploded_scores = posexplode(array(*score_columns.values())).alias(
        "learner", "proba"
    )
    metrics = held_out_metrics(
        scores.select("actual", exploded_scores), "learner", ties_positive=True
    )
    return metrics.withColumn("learner", lit(list(score_columns))[col("learner")])


def cross_validate(
    df: DataFrame,
    key: Sequence[str],
    experiments: Mapping[str, Experiment],
    seeds: Sequence[int],
    learners: Learners = BASE_LEARNERS,
    log: ExperimentLog | None = None,
) -> DataFrame:
    """Fit and evaluate a new stack for each ``experiment``, ``seed`` and stratified ``fold``.

    A *run* is one experiment with one seed. Runs with the same label and seed share their folds,
    and every row is scored. Each stack trains on all rows of the other folds. Labels are validated
    for all runs before the first fit. Runs already in ``log``, which must belong to this dataset,
    are skipped; the rest are appended to it as they finish.
    """
    log = log or ExperimentLog(
        df.sparkSession, new_folder_path(df.sparkSession, "experiments")
    )
    plans, run_records = {}, []
    for name, (features, label) in experiments.items():
        for seed in seeds:
            plan = StackPlan(
                list(features),
                label,
                seed,
                f"_{label}_{seed}",
                leave_one_out_splits(FOLDS),
            )
            run_id = log.run_id(plan, list(key), dict(learners))
            plans[run_id] = plan
            run_records.append(
                {"run": lit(run_id), "experiment": lit(name), "seed": lit(seed)}
            )

    if pending_plans := {
        run_id: plans[run_id] for run_id in log.unfinished(list(plans), FOLDS)
    }:
        with scratch_space():
            _run_and_log_batches(df, key, pending_plans, learners, log)
    requested_runs_df = unpivot_records(df.sparkSession.range(0, 1, 1, 1), run_records)
    return broadcast(requested_runs_df).join(log.read(), "run").drop("run")


def with_out_of_fold_scores(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    seed: int,
    learners: Learners = BASE_LEARNERS,
) -> DataFrame:
    """Add a stratified ``fold``, and ``p_<learner>`` from a model fitted on the other folds."""
    plans = [StackPlan(features, "label", seed)]
    require_trainable(df, plans)
    fold = fold_columns(df, key, {"fold": Stratification(col("label"), seed)}, FOLDS)[
        "fold"
    ]
    schedule = TrainingSchedule.of(df, key, plans, [fold], range(FOLDS))
    ensemble = fit_base_ensemble(schedule.training(), features, learners)
    # Each fit's ID is the index of its held-out fold.
    input_df = ensure_min_partitions(df).withColumns(
        model_inputs(df, schedule.features) | {FIT_ID: fold}
    )
    scored_df = ensemble.score(input_df, schedule.inputs)
    return scored_df.select(*df.columns, col(FIT_ID).alias("fold"), *ensemble.columns)


def _run_and_log_batches(
    df: DataFrame,
    key: Sequence[str],
    plans: Mapping[str, StackPlan],
    learners: Learners,
    log: ExperimentLog,
) -> None:
    stratifications = {
        plan.part: Stratification(binary_label_or_null(plan.label), plan.seed)
        for plan in plans.values()
    }
    folds = fold_columns(df, key, stratifications, FOLDS)
    folds_df = materialize(
        ensure_min_partitions(df).withColumns(folds), "folds", HUGE_METHOD_SETTINGS
    )
    require_trainable(folds_df, list(plans.values()))
    for start in range(0, len(plans), RUNS_PER_BATCH):
        run_ids = list(plans)[start : start + RUNS_PER_BATCH]
        with scratch_space():
            scores = score_held_out_rows(
                folds_df, key, [plans[run_id] for run_id in run_ids], learners
            )
            stack_id = col("plan") * FOLDS + col("part")
            metrics = held_out_metrics(scores.withColumn("stack", stack_id), "stack")
            run_id = get(lit(run_ids), expr(f"int(stack div {FOLDS})"))
            id_columns = {"run": run_id, "fold": col("stack") % FOLDS}
            log.append(metrics.withColumns(id_columns))
