"""Evaluate the stacked model on held-out rows, years and provinces."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from panelspark.ml.experiment_log import ExperimentLog
from panelspark.ml.importance import permutation_importance
from panelspark.ml.learner import Learners
from panelspark.ml.stacking import (
    BASE_LEARNERS,
    INNER_FOLDS,
    StackPlan,
    fit_stacks,
    leave_one_out_splits,
)
from panelspark.ml.validation import (
    FOLDS,
    Experiment,
    cross_validate,
    held_out_metrics,
    score_held_out_rows,
    holdout_plan,
    metrics_by_learner,
    with_holdout,
)
from panelspark.operators.columns import present_columns
from panelspark.operators.metrics import (
    CONFUSION,
    METRICS,
    average_metrics,
    classification_metrics,
    side_by_side,
)
from panelspark.operators.stratify import Stratification, fold_columns
from panelspark.plans.models.matrix import (
    build_feature_matrix,
    available_features,
    read_feature_matrix,
)
from panelspark.plans.preparation.features import read_model_table, with_drop_labels
from panelspark.sources.csv_files import store_csv, write_csv
from panelspark.sources.workspace import materialize, resolve_output_folder
from panelspark.study import (
    ALTERNATIVE_LABELS,
    CYCLONE_FEATURES,
    DROP_PCT,
    FULL_FEATURES,
    LABEL,
    MODEL_SEED,
    PANEL_KEY,
    VALIDATION_SEEDS,
    WEATHER_FEATURES,
)

logger = logging.getLogger(__name__)

# Name of the experiment that uses all features and the primary label.
MAIN_FEATURE_SET = "full_features"
FEATURE_SETS = {MAIN_FEATURE_SET: FULL_FEATURES, "weather_only": WEATHER_FEATURES}
_TEST_RESULT_COLUMNS = ("test_rows", "test_positives", *CONFUSION, *METRICS)


def score_holdout(
    matrix: DataFrame, feature_sets: Iterable[Sequence[str]], learners: Learners
) -> DataFrame:
    """Score the study's holdout test set with one stacked model per feature set."""
    plans = [holdout_plan(features, MODEL_SEED) for features in feature_sets]
    return score_held_out_rows(
        with_holdout(matrix, PANEL_KEY, MODEL_SEED), PANEL_KEY, plans, learners
    )


def evaluate_on_holdout(
    matrix: DataFrame, features: Sequence[str], learners: Learners
) -> DataFrame:
    """Return one row with the training and test set sizes and the stacked model's test metrics."""
    metrics = _holdout_metrics(score_holdout(matrix, [features], learners), "plan")
    return metrics.select(
        (matrix.count() - col("test_rows")).alias("train_rows"), *_TEST_RESULT_COLUMNS
    )


def run_cross_validation(
    matrix: DataFrame,
    experiments: Mapping[str, Experiment],
    learners: Learners,
    log: ExperimentLog | None = None,
) -> DataFrame:
    """Return per-fold metrics for the study protocol: stratified 5-fold CV with five seeds."""
    return cross_validate(
        matrix, PANEL_KEY, experiments, VALIDATION_SEEDS, learners, log
    )


def feature_set_experiments(
    matrix: DataFrame, output_path: str
) -> dict[str, Experiment]:
    """Build the full and weather-only experiments from the features available in ``matrix``.

    Both feature lists are written to ``output_path`` as CSV.
    """
    feature_sets = {
        name: available_features(matrix, features)
        for name, features in FEATURE_SETS.items()
    }
    entries = (
        struct(lit(name), lit(feature))
        for name in feature_sets
        for feature in feature_sets[name]
    )
    feature_sets_df = matrix.sparkSession.range(0, 1, 1, 1).select(
        inline(array(*entries))
    )
    write_csv(feature_sets_df.toDF("feature_set", "feature"), output_path)
    return {name: Experiment(features) for name, features in feature_sets.items()}


def compare_feature_sets(fold_metrics: DataFrame) -> DataFrame:
    """Return the mean cross-validation metrics of the feature sets side by side."""
    mean_metrics = average_metrics(fold_metrics, ["experiment"], repeat="seed")
    return side_by_side(
        mean_metrics, "experiment", {name: name for name in FEATURE_SETS}
    )


def build_threshold_matrix(df: DataFrame) -> DataFrame:
    """Build the feature matrix from a stored table, with any available or derivable alternative labels."""
    if "completion_rate" in df.columns:
        df = with_drop_labels(df)
    labels = present_columns(df, ALTERNATIVE_LABELS)
    return materialize(build_feature_matrix(df, keep=labels), "feature_matrix")


def threshold_experiments(matrix: DataFrame) -> dict[str, Experiment]:
    """Build one experiment per label, skipping missing alternative labels with a warning."""
    for label in ALTERNATIVE_LABELS:
        if label not in matrix.columns:
            logger.warning("skipping the target %s, which the input cannot give", label)
    features = available_features(matrix)
    labels = present_columns(matrix, ALTERNATIVE_LABELS)
    return {MAIN_FEATURE_SET: Experiment(features)} | {
        label: Experiment(features, label) for label in labels
    }


def compare_thresholds(fold_metrics: DataFrame) -> DataFrame:
    """Return row counts and mean cross-validation metrics for the ``threshold_experiments``."""
    thresholds = {MAIN_FEATURE_SET: DROP_PCT} | ALTERNATIVE_LABELS
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )
    experiment = col("experiment")
    seed_window = Window.partitionBy("experiment", "seed")
    group_columns = {
        "target": when(experiment == MAIN_FEATURE_SET, LABEL).otherwise(experiment),
        "threshold_pct": threshold_map[experiment],
        "total_rows": F.sum("test_rows").over(seed_window),
        "positives": F.sum("test_positives").over(seed_window),
    }
    threshold_metrics = fold_metrics.filter(experiment.isin(*thresholds)).withColumns(
        group_columns
    )
    return average_metrics(threshold_metrics, list(group_columns), repeat="seed")


def holdout_evaluation(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Train the stacked model on a stratified 70% of the labelled rows and evaluate on the rest."""
    matrix = read_feature_matrix(spark, data_dir)
    return evaluate_on_holdout(matrix, available_features(matrix), learners)


def stack_permutation_importance(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Compute each feature's permutation importance as the decrease in holdout ROC AUC."""
    split_df = with_holdout(read_feature_matrix(spark, data_dir), PANEL_KEY, MODEL_SEED)
    features = available_features(split_df)
    test_df = materialize(split_df.filter("is_test = 1"), "test_rows")
    model = fit_stacks(
        split_df, PANEL_KEY, [holdout_plan(features, MODEL_SEED)], learners
    )
    return permutation_importance(
        test_df, PANEL_KEY, features, model.score, seed=MODEL_SEED
    )


def learner_comparison(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Compare the stacked model with each of its base learners on a single holdout split."""
    matrix = read_feature_matrix(spark, data_dir)
    scores = score_holdout(matrix, [available_features(matrix)], learners)
    return metrics_by_learner(
        scores, {"stack": "proba"} | {name: f"p_{name}" for name in learners}
    )


def cyclone_feature_gain(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Compare the stacked model with and without cyclone exposure and its lags on one holdout split."""
    all_features = (*FULL_FEATURES, *CYCLONE_FEATURES)
    matrix = read_feature_matrix(spark, data_dir, all_features)
    feature_sets = {
        "full": available_features(matrix),
        "with_cyclones": available_features(matrix, all_features),
    }
    return _holdout_metrics(
        score_holdout(matrix, feature_sets.values(), learners), "plan"
    ).select(
        lit(list(feature_sets))[col("plan")].alias("feature_set"),
        lit([len(features) for features in feature_sets.values()])[col("plan")].alias(
            "features"
        ),
        *_TEST_RESULT_COLUMNS,
    )


def repeated_cv(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Run stratified 5-fold cross-validation with five seeds and return per-fold metrics."""
    matrix = read_feature_matrix(spark, data_dir)
    fold_metrics = run_cross_validation(
        matrix, {MAIN_FEATURE_SET: Experiment(available_features(matrix))}, learners
    )
    total_rows = F.sum("test_rows").over(Window.partitionBy("seed")).alias("total_rows")
    return fold_metrics.select(
        "seed", "fold", total_rows, "test_rows", *CONFUSION, *METRICS
    )


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Learners = BASE_LEARNERS,
) -> DataFrame:
    """Compare cross-validation metrics for the full and weather-only feature sets."""
    matrix = read_feature_matrix(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    experiments = feature_set_experiments(matrix, f"{folder}/feature_sets.csv")
    comparison_df = compare_feature_sets(
        run_cross_validation(matrix, experiments, learners)
    )
    return store_csv(comparison_df, f"{folder}/feature_set_comparison.csv")


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Compare cross-validation metrics across drop thresholds of 5, 10, 15 and 20 percent."""
    matrix = build_threshold_matrix(
        materialize(read_model_table(spark, data_dir), "feature_table")
    )
    fold_metrics = run_cross_validation(matrix, threshold_experiments(matrix), learners)
    return compare_thresholds(fold_metrics)


def forward_validation(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Run walk-forward validation, testing each year with a model trained only on earlier years.

    A year is skipped if its training data has fewer than ``INNER_FOLDS`` rows of either class.
    """
    matrix = read_feature_matrix(spark, data_dir)
    year_counts = matrix.groupBy("year").agg(
        count("*").alias("rows"), F.sum("label").alias("drops")
    )
    year_counts = sorted(year_counts.collect())
    train_years = {}
    train_rows = lit(None).cast("long")
    for index, (year, _, _) in enumerate(year_counts):
        prior_years = year_counts[:index]
        num_rows = sum(row.rows for row in prior_years)
        num_positives = sum(row.drops for row in prior_years)
        if min(num_positives, num_rows - num_positives) >= INNER_FOLDS:
            train_years[year] = [row.year for row in prior_years]
            train_rows = when(col("part") == year, num_rows).otherwise(train_rows)

    if train_years:
        plan = StackPlan(
            available_features(matrix), "label", MODEL_SEED, "year", train_years
        )
        scores = score_held_out_rows(matrix, PANEL_KEY, [plan], learners)
    else:
        scores = spark.createDataFrame([], "part int, actual int, proba double")
    return held_out_metrics(scores, "part").select(
        col("part").alias("test_year"),
        train_rows.alias("train_rows"),
        *_TEST_RESULT_COLUMNS,
    )


def province_grouped_cv(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Run k-fold cross-validation grouped by province and return metrics for each province."""
    matrix = read_feature_matrix(spark, data_dir)
    provinces = materialize(matrix.select("province").distinct(), "provinces")
    folds = fold_columns(
        provinces, ["province"], {"fold": Stratification(lit(0), MODEL_SEED)}, FOLDS
    )
    plan = StackPlan(
        available_features(matrix),
        "label",
        MODEL_SEED,
        "fold",
        leave_one_out_splits(FOLDS),
    )
    group_keys = ["province", "fold"]
    scores = score_held_out_rows(
        matrix.withColumns(folds), PANEL_KEY, [plan], learners, keep=group_keys
    )
    scores = materialize(
        scores.select(*group_keys, "actual", "proba"), "held_out_scores"
    )
    metrics = classification_metrics(scores, group_keys)
    return metrics.select(
        *group_keys, "test_rows", "test_positives", *CONFUSION, "roc_auc"
    )


def _holdout_metrics(scores: DataFrame, group_column: str) -> DataFrame:
    return held_out_metrics(scores, group_column, ties_positive=True)
