"""Metrics, curves and summaries of the held-out scores in the score log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, inline, least, lit, row_number

from panelspark.functions.flags import to_flag
from panelspark.functions.numbers import finite
from panelspark.operators.calendar import flag_events
from panelspark.operators.metrics import (
    approximate_roc_auc,
    average_metrics,
    classification_metrics,
    confusion_rates,
    cutoff_curve,
    exposure_window_rates,
    predicted_label,
    side_by_side,
)
from panelspark.plans.exposure.windows import EXPOSURE_WINDOWS, with_combined_windows
from panelspark.plans.preparation.cyclones import read_storms
from panelspark.sources.tables import read_aliases, read_table
from panelspark.study import ALTERNATIVE_LABELS

COMPARED_RUNS = ("full", "weather_only", *ALTERNATIVE_LABELS)


def is_scored() -> Column:
    """Return whether a log row has a binary label and a probability in [0, 1]."""
    return col("actual").isin(0, 1) & col("proba").between(0, 1)


def read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log rows that have a binary label and a valid probability."""
    return read_table(spark, data_dir, "score_log").filter(is_scored())


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, derived rates and exact ROC AUC for each logged fold."""
    scored_df = read_scored_rows(spark, data_dir)
    metrics_df = classification_metrics(scored_df, ["run_name", "repeat_no", "fold"])
    return metrics_df.drop("test_rows", "test_positives")


def cv_metric_comparison(
    spark: SparkSession, data_dir: str, runs: Sequence[str] = COMPARED_RUNS
) -> DataFrame:
    """Average the logged metrics over folds, then over repeats, and pivot to one column per run."""
    averages = average_metrics(
        fold_metrics(spark, data_dir), ["run_name"], repeat="repeat_no"
    )
    return side_by_side(averages, "run_name", {f"run_{name}": name for name in runs})


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC and precision-recall curve points at every whole-percent cutoff."""
    curve = cutoff_curve(read_scored_rows(spark, data_dir), ["run_name"])
    return curve.withColumns(confusion_rates()).drop("accuracy")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and year in a single pass, for very large logs."""
    return approximate_roc_auc(read_scored_rows(spark, data_dir), ["run_name", "year"])


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compare each run's predicted probabilities with observed drop rates in equal-width bins.

    A model can rank well and still be poorly calibrated. ``brier`` is the mean squared error within
    each bin.
    """
    proba, actual = col("proba"), col("actual")
    band = least(floor(proba * bands).cast("int"), lit(bands - 1))
    return (
        read_scored_rows(spark, data_dir)
        .groupBy("run_name", band.alias("band"))
        .agg(
            count("*").alias("row_count"),
            avg(proba).alias("mean_proba"),
            avg(actual).alias("observed_rate"),
            avg((proba - actual) ** 2).alias("brier"),
        )
    )


def scored_cyclone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's cyclone exposure rate among true positives with its overall rate."""
    storms = read_storms(spark, data_dir, read_aliases(spark, data_dir))
    lags = {"cyclone_exposure": 0, "cyclone_lag1": 1, "cyclone_lead1": -1}
    scored_df = read_scored_rows(spark, data_dir).withColumn(
        "predicted", predicted_label()
    )
    exposure_df = with_combined_windows(
        flag_events(scored_df, storms, ["province"], lags)
    )
    overlap_df = exposure_window_rates(exposure_df, EXPOSURE_WINDOWS, by=["run_name"])
    return overlap_df.drop("positives", "true_neg", "false_pos", "false_neg")


def logged_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's features by their mean absolute logged contribution."""
    contributions = read_table(spark, data_dir, "score_log").select(
        "run_name", inline("contributions")
    )
    summary = (
        contributions.filter(
            col("feature").isNotNull() & finite(col("amount")).isNotNull()
        )
        .groupBy("run_name", "feature")
        .agg(
            count("*").alias("entries"),
            avg(F.abs("amount")).alias("mean_abs"),
            F.max(F.abs("amount")).alias("max_abs"),
            avg(to_flag(col("amount") > 0)).alias("positive_share"),
        )
    )
    # Round to nine decimal places so that floating-point summation order cannot break a tie.
    rank_window = Window.partitionBy("run_name").orderBy(
        F.round("mean_abs", 9).desc(), "feature"
    )
    return summary.withColumn("position", row_number().over(rank_window))
