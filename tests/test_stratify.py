"""Tests that stratified splits and folds are exactly sized, deterministic and unbiased."""

from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, least, lit, sqrt

from panelspark.operators.stratify import Stratification, fold_columns, holdout_column


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with strata of 1, 3, 5, ..., 19 rows and one stratum of 4,900."""
    return spark.range(5000).withColumn("stratum", least(floor(sqrt("id")), lit(10)))


def folded(df):
    stratifications = {
        f"fold{seed}": Stratification(col("stratum"), seed) for seed in (0, 1)
    }
    return (
        df.withColumns(fold_columns(df, ["id"], stratifications, 5))
        .orderBy("id")
        .toPandas()
    )


def test_holdout_size_is_rounded_half_up(rows):
    is_test = holdout_column(
        rows, ["id"], Stratification(col("stratum"), 42), Fraction(3, 10)
    )
    for _, size, test_size in (
        rows.groupBy("stratum").agg(count("*"), F.sum(is_test)).collect()
    ):
        assert test_size == (3 * size + 5) // 10


def test_folds_are_balanced_shuffled_and_independent(rows):
    folds = folded(rows)
    sizes = pd.crosstab(folds.stratum, folds.fold0)
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    for grouping in (folds.fold1, folds.id // 1000):
        assert pd.crosstab(folds.fold0, grouping).stack().between(150, 250).all()


def test_folds_are_independent_of_input_order(rows):
    assert folded(rows).equals(
        folded(rows.repartition(3).sortWithinPartitions(desc("id")))
    )


def test_folds_support_codegen_and_unknown_strata_default_to_fold_zero(spark, rows):
    folds = fold_columns(rows, ["id"], {"fold": Stratification(col("stratum"), 0)}, 5)
    unknown_strata_df = spark.range(40).selectExpr(
        "id", "if(id < 20, 99, NULL) AS stratum"
    )
    assigned_df = unknown_strata_df.withColumns(folds)
    assert {row.fold for row in assigned_df.collect()} == {0}
    assert "lambdafunction" not in str(assigned_df._jdf.queryExecution().executedPlan())
