"""Tests for the learners against reference implementations and MLlib."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, desc, expr, shiftrightunsigned, xxhash64

from panelspark.ml import growing, trees
from panelspark.ml.bayes import GaussianBayes
from panelspark.ml.binning import quantile_bins
from panelspark.ml.growing import TreeGrower, amount
from panelspark.ml.learner import (
    FIT_ID,
    FitSpec,
    TrainingSet,
    fit_single_model,
    score_single_model,
    build_single_training_set,
)
from panelspark.ml.logistic import Logistic
from panelspark.ml.sampling import sample_per_fit
from panelspark.ml.trees import Boosting, Forest
from panelspark.sources.workspace import materialize
from tests.cases import FEATURES, TEST, TRAIN, cases, fit, probabilities
from tests.helpers import count_jobs

TRAIN_X, TEST_X = (pdf[FEATURES].to_numpy().T for pdf in (TRAIN, TEST))


@pytest.fixture(scope="module")
def train(spark):
    return materialize(spark.createDataFrame(TRAIN), "train")


def make_modulo_training(df, num_fits):
    """Build a training set that assigns each row to fit ``id % num_fits``."""
    pdf = df.select("id", "label").toPandas()
    fit_counts = pdf.groupby(pdf.id % num_fits).label.agg(["size", "sum"]).itertuples()
    fit_columns = {
        FIT_ID: expr(f"int(id % {num_fits})"),
        "_label": col("label"),
        "_ticket": col("id"),
    }
    fits = [
        FitSpec(seed, range(len(FEATURES)), size, positives)
        for seed, size, positives in fit_counts
    ]
    return TrainingSet(df.withColumns(fit_columns), FEATURES, fits)


def ridge_objective(pdf, weights):
    log_odds = pdf[FEATURES] @ weights[:-1] + weights[-1]
    return (np.logaddexp(0, log_odds) - pdf.label * log_odds).sum() + (
        weights[:-1] ** 2
    ).sum() / 2


def predict_with_newton(test_x):
    """Fit ridge logistic regression on ``TRAIN`` and return probabilities for ``test_x``."""
    design = np.vstack([TRAIN_X, np.ones(len(TRAIN))])
    ridge = np.append(np.ones(len(FEATURES)), 0)
    weights = np.zeros(len(design))
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-weights @ design))
        gradient = design @ (fitted - TRAIN.label.to_numpy()) + ridge * weights
        hessian = (design * fitted * (1 - fitted)) @ design.T + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient)
    return 1 / (1 + np.exp(-weights[:-1] @ test_x - weights[-1]))


@pytest.mark.parametrize("features", [FEATURES, FEATURES[:4]])
def test_computes_only_requested_derivatives_per_fit(train, features):
    training = replace(make_modulo_training(train, 3), inputs=features)
    weights = np.random.default_rng(0).normal(size=(3, len(features) + 1)) / 1e4
    active, with_hessian = np.array([[True, True, False], [True, False, True]])
    actual = Logistic(penalty=0.0).derivatives(training, weights, active, with_hessian)
    for fit_id, fit_pdf in TRAIN.groupby(TRAIN.id % 3):
        design = fit_pdf[features].assign(intercept=1.0).to_numpy()
        fitted = 1 / (1 + np.exp(-design @ weights[fit_id]))
        gradient = design.T @ (fitted - fit_pdf.label.to_numpy())
        hessian = (design.T * fitted * (1 - fitted)) @ design
        assert actual.gradient[fit_id] == pytest.approx(gradient * (fit_id < 2))
        assert actual.hessian[fit_id] == pytest.approx(hessian * (fit_id < 1))


def test_hessian_reuse_reaches_same_minimum_with_fewer_evaluations(train, monkeypatch):
    def spy_derivatives(
        learner,
        dataset,
        weights,
        active,
        with_hessian,
        derivatives=Logistic.derivatives,
    ):
        hessian_counts[learner] += (active & with_hessian).sum() * (dataset is training)
        return derivatives(learner, dataset, weights, active, with_hessian)

    training = make_modulo_training(train, 2)
    hessian_counts = Counter()
    monkeypatch.setattr(Logistic, "derivatives", spy_derivatives)
    with_reuse = Logistic(pilot_rows=300)
    without_reuse = Logistic(pilot_rows=300, reuse_below=0.0)
    models = with_reuse.fit(training)
    minima = without_reuse.fit(training).objective
    objectives = [
        ridge_objective(TRAIN[TRAIN.id % 2 == n], models.weights[n]) for n in (0, 1)
    ]
    assert objectives == pytest.approx(minima, rel=with_reuse.tolerance)
    assert hessian_counts[with_reuse] < hessian_counts[without_reuse]


def test_logistic_converges_with_outliers_outside_pilot_sample(train):
    pilot_ids = sample_per_fit(make_modulo_training(train, 1), 300).toPandas().id
    outlier_ids = TRAIN[~TRAIN.id.isin(pilot_ids)].groupby("label").id.first().tolist()
    pdf = TRAIN.assign(
        constant=1e6 * (TRAIN.id == outlier_ids[0]) + 2e6 * (TRAIN.id == outlier_ids[1])
    )
    training = make_modulo_training(train.sparkSession.createDataFrame(pdf), 1)
    (minimum,) = Logistic(pilot_rows=0).fit(training).objective
    (weights,) = Logistic(max_iterations=10, pilot_rows=300).fit(training).weights
    assert ridge_objective(pdf, weights) == pytest.approx(minimum, rel=1e-4)


def test_naive_bayes_matches_mllib_and_handles_outliers(spark, train):
    model = fit(GaussianBayes(), train)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    mllib_model = Pipeline(stages=[assembler, NaiveBayes(modelType="gaussian")]).fit(
        train
    )
    scored_df = mllib_model.transform(spark.createDataFrame(TEST)).orderBy("id")
    expected = (
        scored_df.select(vector_to_array("probability")[1]).toArrow()[0].to_numpy()
    )
    assert probabilities(spark, model) == pytest.approx(expected, abs=1e-8)
    assert probabilities(spark, model, TEST[:1].assign(a=1e100, wide=1e100))[0] in (
        0.0,
        1.0,
    )


def test_sample_takes_first_rows_per_fit_in_hash_order(train):
    training = make_modulo_training(train, 3)
    sample_hash = shiftrightunsigned(xxhash64("_ticket", col(FIT_ID).cast("long")), 1)
    ranked = (
        training.rows.withColumn("draw", sample_hash)
        .toPandas()
        .sort_values([FIT_ID, "draw"])
    )
    for size in (1, 300, 5000):
        sample = (
            sample_per_fit(training, size).toPandas().sort_values([FIT_ID, "_place"])
        )
        assert sample.id.tolist() == ranked.groupby(FIT_ID).head(size).id.tolist()


@pytest.mark.parametrize("count", [2, 16, 21])
def test_bins_match_quantiles_and_round_trip_through_packing(spark, count):
    random_features = {
        f"x{n}": np.random.default_rng(n).normal(size=128) for n in range(18)
    }
    pdf = TRAIN[:128].assign(
        **random_features, nearly_always=lambda frame: 1.0 * (frame.id > 1)
    )
    features = [*random_features, "constant", "nearly_always"]
    training = build_single_training_set(
        spark.createDataFrame(pdf), ["id"], features, 0
    )
    bins = quantile_bins(training, count, max_rows=1000)
    levels = np.arange(1, count) / count
    assert bins.edges[0, 0] == pytest.approx(
        np.quantile(pdf.x0, levels, method="inverted_cdf")
    )

    unpack_exprs = [
        f"{bins.of(str(index))} AS bin{index}" for index in range(len(features))
    ]
    binned = (
        bins.add_to(training.rows, training.inputs)
        .selectExpr("*", *unpack_exprs)
        .toPandas()
    )
    for index, name in enumerate(training.inputs):
        assert (
            binned[f"bin{index}"] == np.searchsorted(bins.edges[0, index], binned[name])
        ).all()
    assert (binned.bin18.nunique(), binned.bin19.nunique()) == (
        1,
        2 if count > 2 else 1,
    )


def test_boosting_matches_exhaustive_split_search(spark, train):
    learner = Boosting(3, 3, max_rows=len(TRAIN))
    model = fit(learner, train)

    def compute_margin_updates(train_mask, test_mask, gradients, hessians, depth):
        def score_node(mask):
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + learner.penalty)

        candidates = [
            (score_node(left) + score_node(train_mask & ~left), -feature, -edge)
            for feature, edges in enumerate(model.edges[0] if depth else [])
            for edge in edges
            for left in [train_mask & (TRAIN_X[feature] <= edge)]
            if min(hessians[left].sum(), hessians[train_mask & ~left].sum())
            >= learner.min_leaf_weight
        ]
        if not candidates or max(candidates)[0] <= score_node(train_mask):
            leaf_value = gradients[train_mask].sum() / (
                hessians[train_mask].sum() + learner.penalty
            )
            return (
                np.concatenate([train_mask, test_mask])
                * leaf_value
                * learner.learning_rate
            )
        _, feature, edge = (-value for value in max(candidates))
        train_sides = [
            (TRAIN_X[feature] <= edge) == is_left for is_left in (True, False)
        ]
        test_sides = [(TEST_X[feature] <= edge) == is_left for is_left in (True, False)]
        child_args = (gradients, hessians, depth - 1)
        return sum(
            compute_margin_updates(train_mask & a, test_mask & b, *child_args)
            for a, b in zip(train_sides, test_sides)
        )

    labels = TRAIN.label.to_numpy()
    margins = np.full(
        len(TRAIN) + len(TEST), np.log(labels.mean() / (1 - labels.mean()))
    )
    root_masks = np.ones(len(TRAIN), bool), np.ones(len(TEST), bool)
    for _ in range(learner.trees):
        fitted = 1 / (1 + np.exp(-margins[: len(TRAIN)]))
        gradients = np.rint((labels - fitted) * 4096) / 4096
        hessians = np.ceil(fitted * (1 - fitted) * 4096) / 4096
        margins += compute_margin_updates(
            *root_masks, gradients, hessians, learner.depth
        )
    expected = 1 / (1 + np.exp(-margins[len(TRAIN) :]))
    assert probabilities(spark, model) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(("draws", "bins"), [(128, 16), (180, 21), (1500, 5)])
def test_bit_packed_counts_produce_same_forest_as_per_bin_sums(
    train, monkeypatch, draws, bins
):
    class ReferenceGrower(TreeGrower):
        def tally(self, label):
            return amount(label, "1D")

    # The first fit has only positive labels, which pushes its bit-packed counters to their maximum.
    training = make_modulo_training(
        train.withColumn("label", expr("if(id % 2 = 0, 1, label)")), 2
    )
    forest = Forest(9, 2, rows_per_tree=draws, bins=bins)
    packed_model = forest.fit(training)
    monkeypatch.setattr(trees, "CountingGrower", ReferenceGrower)
    assert packed_model.to_rows() == forest.fit(training).to_rows()
    assert (
        packed_model.leaves[0].max() == 1 and len(np.unique(packed_model.leaves[1])) > 9
    )


def test_tree_job_count_depends_only_on_rounds_and_depth(spark, train):
    def count_fit_jobs(learner, num_fits):
        training = make_modulo_training(train, num_fits)
        return count_jobs(spark, lambda: learner.fit(training))

    assert (
        count_fit_jobs(Boosting(2, 2), 2)
        == count_fit_jobs(Boosting(2, 2), 50)
        < count_fit_jobs(Boosting(2, 3), 2)
    )
    assert count_fit_jobs(Forest(3, 2), 2) == count_fit_jobs(Forest(200, 2), 50)


def test_each_tree_level_reads_from_cache_without_shuffle(spark, train, monkeypatch):
    plans, original_in_steps = [], growing.in_steps

    def capture_plan(df, steps):
        level_df = original_in_steps(df, steps)
        plans.append(level_df._jdf.queryExecution().executedPlan().toString())
        return level_df

    monkeypatch.setattr(growing, "in_steps", capture_plan)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for learner in Forest(3, 2), Boosting(2, 2):
        learner.fit(make_modulo_training(train, 5))
    assert len(plans) == 6
    for plan in plans:
        above_cache, cache_node, _ = plan.partition("InMemoryRelation")
        assert cache_node and " Exchange" not in above_cache
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_model_is_unaffected_by_row_order_and_cache_eviction(spark, train, monkeypatch):
    learners = [Forest(11, 3, max_rows=1000), Boosting(2, 2)]
    expected = [probabilities(spark, fit(learner, train)) for learner in learners]
    original_place = TreeGrower._place

    def evict_caches_then_place(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_place(*args)

    monkeypatch.setattr(TreeGrower, "_place", evict_caches_then_place)
    for learner, scores in zip(learners, expected):
        assert (
            probabilities(spark, fit(learner, train.orderBy(desc("a")))) == scores
        ).all()


def test_trees_without_splits_predict_positive_rate(spark, train):
    for learner in Forest(50, 1), Boosting(1, 1, max_rows=len(TRAIN)):
        model = fit_single_model(learner, train, ["id"], ["constant"], seed=1)
        (proba,) = set(
            probabilities(spark, model, TEST.assign(constant=TEST.a), ["constant"])
        )
        assert proba == pytest.approx(TRAIN.label.mean(), abs=0.02)


def test_forest_scoring_matches_tree_traversal_without_shuffle(train):
    model = fit(Forest(7, 3), train)

    def predict_tree(tree, x, node=1):
        while node < 8:
            feature, split_bin = divmod(int(model.splits[0, tree, node]), 256)
            node = 2 * node + int(
                np.searchsorted(model.edges[0, feature], x[feature]) > split_bin
            )
        return float(model.leaves[0, tree, node - 8])

    scored_df = score_single_model(model, train.filter("id < 301"), FEATURES, "p")
    expected = [
        sum(predict_tree(tree, x) for tree in range(7)) / 7 for x in TRAIN_X.T[:301]
    ]
    assert scored_df.toPandas().sort_values("id").p.tolist() == expected
    assert "Exchange" not in str(scored_df._jdf.queryExecution().executedPlan())
