"""Tests that held-out rows are scored without duplication and evaluated without a row-level sort."""

import pytest
from pyspark.sql.functions import col, expr, when

from panelspark.ml.bayes import GaussianBayes
from panelspark.ml.stacking import StackPlan, fit_stacks, leave_one_out_splits
from panelspark.ml.validation import score_held_out_rows
from panelspark.sources.workspace import materialize
from tests.cases import TEST
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(spark.createDataFrame(TEST), "cases")


def test_each_plan_scores_its_held_out_folds_without_exploding_rows(rows):
    folds_df = rows.withColumn("fold", expr("nullif(id % 4, 3)"))
    plans = [
        StackPlan(["a", "b"], "label", seed, "fold", leave_one_out_splits(2))
        for seed in (0, 1)
    ]
    scores = score_held_out_rows(
        folds_df, ["id"], plans, {"bayes": GaussianBayes()}, keep=["id"]
    )
    actual = sorted(scores.select("plan", "id", "part", "actual").collect())
    held_out_ids = TEST.id[TEST.id % 4 < 2]
    assert actual == [
        (plan, n, n % 4, TEST.label[n]) for plan in (0, 1) for n in held_out_ids
    ]
    physical_plan = str(scores._jdf.queryExecution().executedPlan())
    assert "MapInArrow" in physical_plan and "Generate" not in physical_plan


def test_held_out_scoring_reuses_training_bundles(rows):
    split_df = rows.withColumn("side", col("id") % 2)
    learners = {"bayes": GaussianBayes()}
    # Labels may be null in the held-out split.
    split_df = split_df.withColumn("label", when(col("id") != 1, col("label")))
    plans = [StackPlan(["a", "b"], "label", 0, "side", {1: [0]})]
    scores = score_held_out_rows(split_df, ["id"], plans, learners, keep=["id"])
    assert set(scores.inputFiles()).isdisjoint(rows.inputFiles())
    expected = fit_stacks(split_df, ["id"], plans, learners).score(
        split_df.filter("side = 1")
    )
    expected = expected.select("id", "label", "proba").collect()
    assert_rows_equal(scores.select("id", "actual", "proba"), expected)
