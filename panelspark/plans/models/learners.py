"""Train and score each of the four base learners individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit

from panelspark.ml.bayes import GaussianBayes
from panelspark.ml.learner import (
    Learners,
    fit_single_model,
    score_single_model,
    sigmoid,
)
from panelspark.ml.mllib import Examples, MllibBoosting, MllibForest, MllibLogistic
from panelspark.ml.stacking import BASE_LEARNERS
from panelspark.ml.validation import with_holdout, with_out_of_fold_scores
from panelspark.operators.balance import ensure_min_partitions
from panelspark.operators.columns import unpivot_aggregates
from panelspark.operators.metrics import predicted_label
from panelspark.plans.models.matrix import available_features, read_feature_matrix
from panelspark.study import FULL_FEATURES, MODEL_SEED, PANEL_KEY


def logistic_fit(
    spark: SparkSession, data_dir: str, learner: MllibLogistic = MllibLogistic()
) -> DataFrame:
    """Fit a regularized logistic regression on all labelled rows and return its coefficients."""
    matrix = read_feature_matrix(spark, data_dir)
    model = learner.fit(_build_examples(matrix))
    coefficients = (
        {
            "term": lit(term),
            "weight": lit(weight),
            "objective": lit(model.objective.item()),
            "train_rows": count("*"),
        }
        for term, weight in zip(
            [*available_features(matrix), "intercept"], model.weights[0].tolist()
        )
    )
    return unpivot_aggregates(matrix, coefficients)


def naive_bayes_scores(
    spark: SparkSession, data_dir: str, learner: GaussianBayes = GaussianBayes()
) -> DataFrame:
    """Fit Gaussian naive Bayes on all labelled rows and score them."""
    matrix = read_feature_matrix(spark, data_dir)
    model = fit_single_model(learner, *_build_examples(matrix))
    scored_df = score_single_model(model, matrix, available_features(matrix), "proba")
    return scored_df.drop(*FULL_FEATURES).withColumn("predicted", predicted_label())


def forest_scores(
    spark: SparkSession, data_dir: str, learner: MllibForest = MllibForest()
) -> DataFrame:
    """Fit a random forest on the training set and score both the training and test sets."""
    split_df = with_holdout(read_feature_matrix(spark, data_dir), PANEL_KEY, MODEL_SEED)
    model = learner.fit(_build_examples(split_df.filter("is_test = 0")))
    return (
        model.with_score(ensure_min_partitions(split_df), "proba")
        .drop(*FULL_FEATURES)
        .withColumn("proba", least("proba", lit(1.0)))
        .withColumn("predicted", predicted_label(ties_positive=True))
    )


def boosted_scores(
    spark: SparkSession, data_dir: str, learner: MllibBoosting = MllibBoosting()
) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score both the training and test sets."""
    split_df = with_holdout(read_feature_matrix(spark, data_dir), PANEL_KEY, MODEL_SEED)
    model = learner.fit(_build_examples(split_df.filter("is_test = 0")))
    return (
        model.with_score(split_df, "log_odds")
        .drop(*FULL_FEATURES)
        .withColumn("proba", sigmoid(col("log_odds")))
        .withColumn("predicted", predicted_label(ties_positive=True))
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, learners: Learners = BASE_LEARNERS
) -> DataFrame:
    """Return each base learner's out-of-fold probability for every labelled row."""
    matrix = read_feature_matrix(spark, data_dir)
    scored_df = with_out_of_fold_scores(
        matrix, PANEL_KEY, available_features(matrix), MODEL_SEED, learners
    )
    return scored_df.drop(*FULL_FEATURES)


def _build_examples(df: DataFrame) -> Examples:
    return Examples(df, PANEL_KEY, available_features(df), MODEL_SEED)
