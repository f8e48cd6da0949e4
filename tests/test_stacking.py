"""Tests for stacked ensembles trained in shared passes: per-fit data, leakage and job counts."""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from panelspark.ml import stacking
from panelspark.ml.bayes import GaussianBayes
from panelspark.ml.learner import FIT_ID, Learner
from panelspark.ml.logistic import Logistic
from panelspark.ml.stacking import StackPlan, fit_stacks, leave_one_out_splits
from panelspark.ml.trees import Boosting, Forest
from panelspark.ml.validation import Experiment, cross_validate, score_held_out_rows
from panelspark.operators.columns import MissingColumnError
from panelspark.sources.workspace import materialize
from tests.cases import FEATURES, TRAIN, cases, fit, probabilities
from tests.helpers import FAST_LEARNERS, count_jobs, pairwise_auc

BAYES = {"bayes": GaussianBayes()}


@dataclass
class SpyLearner:
    """Learner wrapper that records the row count of each fit and the fitted models."""

    learner: Learner
    sizes: list = field(default_factory=list, repr=False)
    models: list = field(default_factory=list, repr=False)

    def fit(self, training):
        counts = sorted(
            training.rows.groupBy(FIT_ID).agg(count("*"), F.sum("_label")).collect()
        )
        assert [row[1:] for row in counts] == [
            (spec.rows, spec.positives) for spec in training.fits
        ]
        self.sizes += [row[1] for row in counts]
        self.models.append(self.learner.fit(training))
        return self.models[-1]


@pytest.fixture(scope="module")
def train(spark):
    return materialize(
        spark.createDataFrame(TRAIN).withColumn("fold", col("id") % 2), "train"
    )


def test_each_stack_fit_trains_separate_forest_on_all_its_rows(spark, train):
    forest = SpyLearner(Forest(max_rows=len(TRAIN)))
    stack = fit_stacks(
        train, ["id"], [StackPlan(FEATURES, "label", 1)], {"forest": forest}
    )
    assert sorted(forest.sizes) == pytest.approx([4000] * 5 + [5000], abs=2)
    assert (
        len({tree.tobytes() for trees in forest.models[0].splits for tree in trees})
        == 6 * 200
    )
    standalone_scores = probabilities(spark, fit(forest.learner, train))
    assert (
        probabilities(spark, stack.base.models["forest"]) == standalone_scores
    ).all()


def test_stack_is_robust_to_extreme_feature_value(train):
    df = train.withColumn("wide", when(col("id") == 0, 1e39).otherwise(col("wide")))
    plan = StackPlan(FEATURES, "label", 1)
    meta_model = fit_stacks(df, ["id"], [plan], {"boosted": Boosting(1, 3)}).meta
    assert meta_model.weights[0, 0] > 1
    assert meta_model.objective[0] < 0.9 * len(TRAIN) * math.log(2)


def test_held_out_rows_do_not_leak_into_training(train):
    """Corrupting half of a fold changes the other fold's scores, but not its remaining half's."""
    is_corrupted = col("id") % 4 == 0
    corrupted_df = train.withColumns(
        {
            "label": when(is_corrupted, 1).otherwise(col("label")),
            "a": when(is_corrupted, col("a") * 50 + 9).otherwise(col("a")),
        }
    )
    plan = StackPlan(FEATURES, "label", 3, "fold", leave_one_out_splits(2))
    learners = FAST_LEARNERS | {"forest": SpyLearner(FAST_LEARNERS["forest"])}
    before, after = (
        score_held_out_rows(df, ["id"], [plan], learners, keep=["id"])
        .orderBy("id")
        .toPandas()
        for df in (train, corrupted_df)
    )
    score_diff = (before.proba - after.proba).abs()
    assert list(before.id) == list(TRAIN.id)
    assert score_diff[before.id % 4 == 2].max() < 1e-9
    assert score_diff[before.part != 0].mean() > 0.01
    same_edges = np.equal(*(models.edges for models in learners["forest"].models)).all(
        axis=(1, 2)
    )
    assert same_edges.tolist() == [True] * 6 + [False] * 6


def test_stacks_trained_together_are_independent(train):
    """A stack is unaffected by another plan, or by changes to features only that plan uses."""
    narrow_plan = StackPlan(["b", "a"], "label", 3, "fold", leave_one_out_splits(2))
    other_plan = StackPlan(
        ["b", "wide", "a", "rare"], "other", 4, "fold", leave_one_out_splits(2)
    )
    overrides = {"wide": col("label") * 1e6, "other": (col("b") > 0).cast("int")}
    standalone, batched = (
        score_held_out_rows(df, ["id"], plans, FAST_LEARNERS, ["id"])
        .orderBy("id")
        .toPandas()
        for df, plans in [
            (train, [narrow_plan]),
            (train.withColumns(overrides), [other_plan, narrow_plan]),
        ]
    )
    assert batched.proba[batched.plan == 1].tolist() == pytest.approx(
        standalone.proba.tolist(), abs=1e-9
    )
    assert batched.actual[batched.plan == 0].tolist() == (TRAIN.b > 0).tolist()
    assert pairwise_auc(TRAIN.b > 0, batched.proba[batched.plan == 0]) > 0.99


def test_cross_validation_fits_base_and_meta_learners_on_all_training_rows(
    spark, monkeypatch
):
    base = SpyLearner(GaussianBayes())
    meta = SpyLearner(stacking.META_LEARNER)
    monkeypatch.setattr(stacking, "META_LEARNER", meta)
    df = materialize(spark.createDataFrame(cases(15_000, 9)), "many")
    experiments = {"telling": Experiment(["a", "b"]), "noise": Experiment(["wide"])}
    fold_metrics = cross_validate(
        df, ["id"], experiments, [3], {"bayes": base}
    ).toPandas()
    assert meta.sizes == pytest.approx([12_000] * 10, abs=2)
    assert sorted(base.sizes) == pytest.approx([9_600] * 50 + [12_000] * 10, abs=8)
    by_experiment = fold_metrics.groupby("experiment")
    assert by_experiment.test_rows.sum().to_dict() == dict.fromkeys(experiments, 15_000)
    assert (
        by_experiment.roc_auc.max()["noise"]
        < 0.55
        < by_experiment.roc_auc.min()["telling"]
    )


def test_five_seeds_take_about_as_many_jobs_as_one(spark, train):
    def count_cv_jobs(seeds):
        args = (train, ["id"], {"all": Experiment(FEATURES)}, seeds, FAST_LEARNERS)
        return count_jobs(spark, lambda: cross_validate(*args).collect())

    assert count_cv_jobs(range(5)) <= 1.1 * count_cv_jobs([0]) < 250


def test_packed_derivatives_read_each_row_once_and_match_unpacked(train, monkeypatch):
    class ParityCheckLearner:
        def fit(self, training):
            all_fits = np.ones(len(training.fits), bool)
            weights = np.random.default_rng(0).normal(
                size=(len(all_fits), len(training.inputs) + 1)
            )
            packed, unpacked = (
                Logistic().derivatives(dataset, weights, all_fits, all_fits)
                for dataset in (training, replace(training, packed=None))
            )
            assert all(
                actual == pytest.approx(expected)
                for actual, expected in zip(packed, unpacked)
            )
            packed_row_counts.append(training.packed.rows.count())
            return Logistic(max_iterations=2).fit(training)

    packed_row_counts = []
    monkeypatch.setattr(stacking, "META_LEARNER", ParityCheckLearner())
    plans = [
        StackPlan(features, "label", 3, "fold", leave_one_out_splits(2))
        for features in (["a"], ["b", "a"])
    ]
    fit_stacks(train, ["id"], plans, {"logistic": ParityCheckLearner()})
    assert packed_row_counts == [len(TRAIN)] * 2
