"""Binary classification metrics, computed for any number of groups at once.

Scored rows have a 0/1 label ``actual`` and a column ``proba``, the positive-class probability.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bround,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from panelspark.functions.flags import to_flag
from panelspark.functions.numbers import percent, divide_or_zero
from panelspark.operators.columns import alias_columns
from panelspark.operators.series import Series

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION = {
    "true_neg": (0, 0),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_pos": (1, 1),
}
METRICS = ("accuracy", "f1", "roc_auc", "recall", "precision")


def predicted_label(ties_positive: bool = False) -> Column:
    """Return 1 if ``proba`` > 0.5 (>= 0.5 with ``ties_positive``), otherwise 0."""
    return to_flag(col("proba") >= 0.5 if ties_positive else col("proba") > 0.5)


def confusion_counts(predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    cell_index = col("actual") * 2 + predicted
    return {
        name: count_if(cell_index == row * 2 + column)
        for name, (row, column) in CONFUSION.items()
    }


def confusion_rates() -> dict[str, Column]:
    """Derive positive-class rates from the confusion matrix columns; a zero denominator gives 0."""
    tn, fp, fn, tp = map(col, CONFUSION)
    return {
        "accuracy": divide_or_zero(tp + tn, tn + fp + fn + tp),
        "recall": divide_or_zero(tp, tp + fn),
        "false_pos_rate": divide_or_zero(fp, fp + tn),
        "precision": divide_or_zero(tp, tp + fp),
        "f1": divide_or_zero(tp * 2, tp * 2 + fp + fn),
    }


def classification_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), ties_positive: bool = False
) -> DataFrame:
    """Compute ``test_rows``, ``test_positives``, the confusion matrix and ``METRICS`` per group.

    ROC AUC is exact, with ties counting as half, and is null if either class is absent.
    ``scored_df`` is read more than once.
    """
    series = Series.of(scored_df, by, ["proba"])
    score_counts = series.running_total(
        _label_counts_by_score(scored_df, by), "negatives_so_far", col("negatives")
    )
    predicted = predicted_label(ties_positive)
    counts = {
        name: F.sum(
            when(predicted == y_pred, col("positives" if y_true else "negatives"))
        )
        for name, (y_true, y_pred) in CONFUSION.items()
    }
    counts["test_rows"] = F.sum(col("positives") + col("negatives"))
    counts["test_positives"] = F.sum("positives")
    return (
        score_counts.groupBy(*by)
        .agg(*alias_columns(counts), _area_under_curve().alias("roc_auc"))
        .fillna(0, list(counts))
        .withColumns(confusion_rates())
        .select(*by, "test_rows", "test_positives", *CONFUSION, *METRICS)
    )


def approximate_roc_auc(
    scored_df: DataFrame, by: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Compute exact label counts and ROC AUC within ``max_error`` per group, in one unsorted pass.

    Each class's scores are approximated by evenly spaced quantiles from a sketch. This shifts the
    class's CDF by at most half the spacing plus the sketch's rank error, and the AUC by at most the
    sum over both classes, regardless of ties or clustering in the scores.
    """
    num_quantiles = round(2 / max_error)
    quantile_levels = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    sketches = scored_df.groupBy(*by, "actual").agg(
        count("*").alias("rows"),
        percentile_approx("proba", quantile_levels, 2 * num_quantiles).alias("scores"),
    )
    class_counts = {
        "positive_rows": F.max(col("rows") * col("actual")),
        "negative_rows": F.max(col("rows") * (1 - col("actual"))),
    }
    quantiles_df = sketches.withColumn("proba", explode("scores"))
    score_counts = Series(tuple(by), ("proba",)).running_total(
        _label_counts_by_score(quantiles_df, by, *alias_columns(class_counts)),
        "negatives_so_far",
        col("negatives"),
    )
    return score_counts.groupBy(*by).agg(
        F.max("positive_rows").alias("positives"),
        F.max("negative_rows").alias("negatives"),
        _area_under_curve().alias("roc_auc"),
    )


def cutoff_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix of ``proba`` >= cutoff per group and ``cutoff_pct`` 0 to 100."""
    rounded_pct = rint(col("proba") * 100)
    max_cutoff_met = (rounded_pct - to_flag(col("proba") < rounded_pct / 100)).cast(
        "int"
    )
    histogram_df = _label_counts_by_score(
        scored_df.withColumn("proba", max_cutoff_met), by
    )

    def count_cell(y_true: int, y_pred: int) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            matches_prediction = to_flag(bucket["proba"] >= col("cutoff_pct")) == y_pred
            return (
                acc
                + to_flag(matches_prediction)
                * bucket["positives" if y_true else "negatives"]
            )

        return aggregate("bands", lit(0).cast("long"), add_bucket)

    return (
        histogram_df.groupBy(*by)
        .agg(collect_list(struct("proba", "positives", "negatives")).alias("bands"))
        .withColumn("cutoff_pct", explode(sequence(lit(0), lit(100))))
        .select(
            *by,
            "cutoff_pct",
            *(count_cell(*labels).alias(name) for name, labels in CONFUSION.items()),
        )
    )


def average_metrics(
    fold_metrics: DataFrame, by: Sequence[str], repeat: str, decimals: int = 3
) -> DataFrame:
    """Take unweighted means of ``METRICS`` over folds, then over repeats, rounding half to even."""
    repeat_metrics = fold_metrics.groupBy(*by, repeat).agg(
        *(avg(name).alias(name) for name in METRICS)
    )
    means = {name: bround(avg(name), decimals) for name in METRICS}
    return repeat_metrics.groupBy(*by).agg(*alias_columns(means))


def side_by_side(
    averages: DataFrame, run_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per metric and one column per run; ``columns`` maps column names to runs."""
    metric_rows = [
        struct(
            lit(metric).alias("metric"),
            *(
                F.max(when(col(run_column) == run, col(metric))).alias(name)
                for name, run in columns.items()
            ),
        )
        for metric in METRICS
    ]
    return averages.agg(array(*metric_rows).alias("rows")).select(inline("rows"))


def exposure_window_rates(
    predictions: DataFrame, windows: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of true positives (``tp_``) and of all rows (``all_``) in each window.

    ``windows`` maps names to 0/1 columns. The result includes row counts and the confusion matrix.
    """
    counts = {"total_rows": count("*"), "positives": count_if(col("actual") == 1)}
    counts |= confusion_counts(col("predicted"))
    group_filters = {
        "tp": (col("actual") == 1) & (col("predicted") == 1),
        "all": lit(True),
    }
    percentages = {
        f"{group}_{name}_pct": percent(
            count_if(in_group & (col(column) == 1)), count_if(in_group), places=2
        )
        for group, in_group in group_filters.items()
        for name, column in windows.items()
    }
    return predictions.groupBy(*by).agg(*alias_columns(counts | percentages))


def _label_counts_by_score(
    scored_df: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Count labels per group and distinct score, so ties are combined before the shuffle."""
    return scored_df.groupBy(*by, "proba").agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
        *extra_aggregates,
    )


def _area_under_curve() -> Column:
    """Compute ROC AUC as the share of concordant positive-negative pairs, counting ties as half."""
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    return try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )
