"""Synthetic labelled data for the learner and stacking tests."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelspark.ml.learner import Learner, Models, fit_single_model, score_single_model

FEATURES = ["a", "b", "wide", "rare", "constant"]


def cases(num_rows: int, seed: int) -> pd.DataFrame:
    """Generate a binary classification dataset.

    It has two interacting features, an unscaled feature with outliers, a rare flag and a constant.
    """
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"id": range(num_rows), "a": rng.normal(size=num_rows), "constant": 3.3}
    )
    pdf["b"], pdf["wide"] = rng.normal(size=num_rows), rng.lognormal(5, 2, num_rows)
    pdf["rare"] = (rng.random(num_rows) < 0.02) * 1.0
    logits = pdf.a + 2 * pdf.a * pdf.b + 3 * pdf.rare
    return pdf.assign(label=(logits > rng.logistic(size=num_rows)) * 1)


TRAIN, TEST = cases(5000, 7), cases(2000, 8)


def fit(learner: Learner, train_df: DataFrame) -> Models:
    """Fit a single model on all features."""
    return fit_single_model(learner, train_df, ["id"], FEATURES, seed=1)


def probabilities(
    spark: SparkSession,
    model: Models,
    pdf: pd.DataFrame = TEST,
    features: Sequence[str] = FEATURES,
) -> np.ndarray:
    """Return a single model's predicted probabilities, ordered by ID."""
    scored_df = score_single_model(model, spark.createDataFrame(pdf), features, "p")
    return scored_df.toPandas().sort_values("id").p.to_numpy()
