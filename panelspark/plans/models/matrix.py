"""Build the feature matrix shared by all models, along with its train/test splits and folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from panelspark.ml.learner import model_input
from panelspark.ml.validation import FOLDS, with_holdout
from panelspark.operators.columns import (
    first_present_column,
    present_columns,
    require_columns,
    unpivot_aggregates,
    unpivot_records,
)
from panelspark.operators.stratify import Stratification, fold_columns
from panelspark.plans.preparation.features import read_model_table, store_model_rows
from panelspark.plans.preparation.merge import read_merged_panel
from panelspark.study import (
    FULL_FEATURES,
    LABEL,
    MODEL_SEED,
    PANEL_KEY,
    VALIDATION_SEEDS,
)

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_feature_matrix(
    df: DataFrame, features: Sequence[str] = FULL_FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the labelled rows and available features, filling missing feature values with zero.

    The completion rate is both a feature and the source of the label (target leakage), so models
    trained on this matrix are descriptive rather than predictive.
    """
    require_columns(df, [*PANEL_KEY, LABEL], "feature table")
    feature_columns = [
        model_input(name).alias(name) for name in present_columns(df, features)
    ]
    label = col(LABEL).cast("int").alias("label")
    return df.dropna(subset=[LABEL]).select(*PANEL_KEY, label, *feature_columns, *keep)


def available_features(
    matrix: DataFrame, features: Sequence[str] = FULL_FEATURES
) -> list[str]:
    """Return the requested features present in ``matrix``, raising an error if there are none."""
    first_present_column(matrix, features, "feature table")
    return present_columns(matrix, features)


def read_feature_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Build the feature matrix from the raw tables and materialize it for repeated training passes."""
    return store_model_rows(
        spark, data_dir, lambda df: build_feature_matrix(df, features)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the labelled rows and the zero-filled, unscaled features that all models train on."""
    return build_feature_matrix(read_model_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows 70/30 into training and test sets, exactly stratified by label."""
    return with_holdout(_read_labelled_keys(spark, data_dir), PANEL_KEY, MODEL_SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to five shuffled, stratified folds for each of five seeds."""
    labelled_df = _read_labelled_keys(spark, data_dir)
    stratifications = {
        seed: Stratification(col("label"), seed) for seed in VALIDATION_SEEDS
    }
    folds = fold_columns(labelled_df, PANEL_KEY, stratifications, FOLDS)
    records = ({"seed": lit(seed), "fold": fold} for seed, fold in folds.items())
    return unpivot_records(labelled_df, records, keep=labelled_df.columns).select(
        "seed", *labelled_df.columns, "fold"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per year with approximate quantiles to detect drift and outliers."""
    matrix = feature_matrix(spark, data_dir)
    aggregates = []
    for name in available_features(matrix):
        quantiles = percentile_approx(name, list(_QUANTILES.values()), accuracy=1000)
        aggregates.append(
            {"feature": lit(name), "row_count": count("*"), "min_value": F.min(name)}
            | {column: quantiles[index] for index, column in enumerate(_QUANTILES)}
            | {"max_value": F.max(name)}
        )
    profile_df = unpivot_aggregates(matrix, aggregates, by=["year"])
    return profile_df.select("feature", "year", *profile_df.columns[2:])


def _read_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the feature matrix's keys and labels, which avoids weather imputation."""
    return build_feature_matrix(read_merged_panel(spark, data_dir, [LABEL]))
