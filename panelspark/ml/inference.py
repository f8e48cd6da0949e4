"""Cluster-robust standard errors for logistic regression coefficients."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.ml.learner import join_fit_parameters, build_single_training_set
from panelspark.ml.logistic import Logistic, invert_hessians, with_residuals


class Estimate(NamedTuple):
    """A log-odds coefficient and its standard error."""

    weight: float
    std_error: float


def fit_clustered_logistic(
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    cluster_col: str,
    learner: Logistic = Logistic(),
) -> dict[str, Estimate]:
    """Return the coefficient and cluster-robust standard error of each feature and ``intercept``.

    The covariance is the sandwich estimator H^-1 B H^-1 (Liang and Zeger, 1986), where H is the
    Hessian of the penalised objective and B is the sum of the outer products of the per-cluster
    gradients. Its diagonal is the sum of each cluster's squared influence H^-1 g, which takes one
    aggregation by cluster and one across clusters. ``rows`` must be materialized and have a 0/1
    ``label`` with both classes present.
    """
    training = build_single_training_set(
        rows, key, features, seed=0, keep=[cluster_col]
    )
    weights = replace(learner, tolerance=1e-10, reuse_below=0.0).fit(training).weights
    fit_mask = np.array([True])
    inverse_hessian = invert_hessians(
        learner.derivatives(training, weights, fit_mask, with_hessian=fit_mask).hessian[
            0
        ]
    )

    residuals_df = with_residuals(
        join_fit_parameters(training.rows, _weights=weights), training.inputs
    )
    gradient_sql = ", ".join(
        f"sum(_residual * {term})" for term in [*training.inputs, "1D"]
    )
    gradients_df = residuals_df.groupBy(cluster_col).agg(
        F.expr(f"array({gradient_sql}) AS _gradient")
    )
    influence_exprs = (
        " + ".join(f"_gradient[{i}] * {factor}D" for i, factor in enumerate(factors))
        for factors in inverse_hessian.tolist()
    )
    std_errors = gradients_df.selectExpr(
        *(f"sqrt(sum(power({expr}, 2)))" for expr in influence_exprs)
    ).first()
    return dict(
        zip([*features, "intercept"], map(Estimate, weights[0].tolist(), std_errors))
    )
