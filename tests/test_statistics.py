"""Tests for correlation, medians, bootstrapping and fixed effects against reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from panelspark.jobs import JOBS
from panelspark.operators.bootstrap import bootstrap_sums
from panelspark.operators.fixed_effects import fit_two_way_fixed_effects
from panelspark.operators.statistics import correlation, exact_median
from tests.helpers import assert_rows_equal, make_df


@pytest.mark.usefixtures("sliced")
def test_exact_median(spark):
    rng = np.random.default_rng(2)
    groups = {
        "even": rng.random(400),
        "odd": rng.random(401),
        "tied": rng.integers(0, 4, 500),
        "between ties": [1, 1, 5, 5],
        "single": [3],
    }
    rows = [(name, float(x)) for name, xs in groups.items() for x in xs] + [
        ("single", None)
    ]
    actual_df = exact_median(
        make_df(spark, rows, "name string, x double"), ["name"], "x", "median"
    )
    assert_rows_equal(
        actual_df, [(name, float(np.median(xs))) for name, xs in groups.items()]
    )


def test_correlation_is_null_without_variance_in_complete_pairs(spark):
    rows = [("constant", 0.1, 1.0), ("constant", 0.1, 2.0), ("constant", 5.0, None)]
    rows += [("one", 1.0, 1.0), ("falling", 1.0, 4.0), ("falling", 2.0, 2.0)]
    pairs_df = make_df(spark, rows, "name string, x double, y double")
    actual_df = pairs_df.groupBy("name").agg(correlation(col("x"), col("y")))
    assert_rows_equal(actual_df, [("constant", None), ("one", None), ("falling", -1.0)])


def test_bootstrap_resamples_are_multinomial_and_deterministic(spark):
    clusters_df = spark.range(400).select(
        "id", lit(1).alias("one"), (col("id") % 7).alias("x")
    )
    first, second = (
        bootstrap_sums(df, "id", ["one", "x"], 3000, seed=5)
        .orderBy("resample")
        .toPandas()
        for df in (clusters_df, clusters_df.orderBy(desc("id")))
    )
    assert first.equals(second)
    assert set(first.one) == {400}
    x = np.arange(400) % 7
    assert first.x.mean() == pytest.approx(x.sum(), rel=0.005)
    assert first.x.var() == pytest.approx(400 * x.var(), rel=0.1)


def test_fixed_effects_fit_returns_none_when_not_identifiable(spark):
    panel_df = spark.range(60).selectExpr(
        "id div 6 AS site",
        "id % 6 AS at",
        "int(id % 6 = 2) AS everywhere",
        "sin(id) AS y",
    )
    assert (
        fit_two_way_fixed_effects(panel_df, "site", col("at"), 8, ["everywhere"], "y")
        is None
    )
    assert (
        fit_two_way_fixed_effects(
            panel_df.limit(0), "site", col("at"), 8, ["everywhere"], "y"
        )
        is None
    )
