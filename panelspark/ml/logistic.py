"""L2-regularised logistic regression, trained with Newton's method for all fits at once.

Each iteration runs one aggregation that sums the loss, gradient and Hessian of every fit over all
of its rows. A fit halves its step if its objective increased, and skips later passes once converged.

Computing the Hessian dominates the cost of a pass, but it changes little near the minimum. Large
fits therefore warm-start on a small pilot sample and then maintain its Hessian with BFGS updates,
leaving about four cheap passes over the full data. If progress slows, the Hessian is recomputed.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from panelspark.ml.learner import (
    FIT_ID,
    TrainingBlock,
    Models,
    TrainingSet,
    expit,
    sum_by_fit,
)
from panelspark.ml.sampling import cached_sample

logger = logging.getLogger(__name__)

# exp() overflows for values much larger than this.
_MAX_LOG_ODDS = 700.0


@dataclass(frozen=True, eq=False)
class LogisticModels(Models):
    """Per-fit ``weights`` (coefficients, then the intercept) and their training ``objective``."""

    weights: np.ndarray
    objective: np.ndarray

    def probabilities(self, fit: int, x: np.ndarray) -> np.ndarray:
        # Avoid a matrix product, which could round identical rows differently by block position.
        *weights, intercept = self.weights[fit]
        return expit(
            sum(weight * values for weight, values in zip(weights, x)) + intercept
        )


class Derivatives(NamedTuple):
    """The objective, gradient and Hessian of each fit at given weights."""

    objective: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


class _ConvergenceState(NamedTuple):
    weights: np.ndarray
    objective: np.ndarray
    hessian: np.ndarray
    unconverged: int


@dataclass(frozen=True)
class Logistic:
    """Minimises the summed log loss plus ``penalty`` times half the squared feature weights.

    A fit converges once a step's predicted decrease is within ``tolerance``, relative to the
    objective. The other settings affect the optimisation path but not the minimum, for fits with
    more than eight times ``pilot_rows`` rows: the first ``pilot_steps`` run on a sample of
    ``pilot_rows`` rows, and the Hessian is reused while each step's predicted decrease is less than
    ``reuse_below`` times the previous one.
    """

    penalty: float = 1.0
    max_iterations: int = 500
    tolerance: float = 1e-4
    pilot_rows: int = 1_000
    pilot_steps: int = 6
    reuse_below: float = 0.25

    def fit(self, training: TrainingSet) -> LogisticModels:
        initial_weights = np.zeros((len(training.fits), len(training.inputs) + 1))
        hessian = None
        is_large = 0 < 8 * self.pilot_rows < max(fit.rows for fit in training.fits)
        if is_large and self.pilot_steps:
            initial_weights, hessian = self._pilot(training, initial_weights)
        reuse_below = self.reuse_below if is_large else 0.0
        result = self._minimise(
            training, initial_weights, self.max_iterations, reuse_below, hessian
        )
        if result.unconverged:
            logger.warning("%d logistic fits have not converged", result.unconverged)
        return LogisticModels(result.weights, result.objective)

    def _pilot(
        self, training: TrainingSet, initial_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train each fit on a sample and return its weights and estimated full-data Hessian."""
        with cached_sample(training, self.pilot_rows) as sample_df:
            pilot = replace(training, rows=sample_df, packed=None)
            result = self._minimise(pilot, initial_weights, self.pilot_steps)
        scales = np.array([max(fit.rows / self.pilot_rows, 1) for fit in training.fits])
        ridge = np.diag(self._ridge(training))
        return result.weights, (result.hessian - ridge) * scales[:, None, None] + ridge

    def _minimise(
        self,
        training: TrainingSet,
        initial_weights: np.ndarray,
        max_iterations: int,
        reuse_below: float = 0.0,
        hessian: np.ndarray | None = None,
    ) -> _ConvergenceState:
        weights = np.zeros_like(initial_weights)
        steps = initial_weights.copy()
        active = np.ones(len(initial_weights), bool)
        gradient = np.zeros_like(initial_weights)
        recompute = np.full(len(initial_weights), hessian is None)
        hessian = (
            np.zeros((*initial_weights.shape, initial_weights.shape[1]))
            if hessian is None
            else hessian.copy()
        )
        # Initial weights are discarded if they do worse than all-zero weights.
        objective = np.array(
            [(fit.rows + 1) * math.log(2) * (1 + 1e-9) for fit in training.fits]
        )
        # Baseline for the first step, which has no previous predicted decrease to compare against.
        predicted_decrease = objective / 5
        for iteration in range(max_iterations):
            trial = self.derivatives(training, weights + steps, active, recompute)
            accepted = active & (trial.objective <= objective)
            reused = accepted & ~recompute
            hessian[accepted & recompute] = trial.hessian[accepted & recompute]
            if iteration:
                gradient_deltas = trial.gradient[reused] - gradient[reused]
                hessian[reused] = _bfgs_update(
                    hessian[reused], steps[reused], gradient_deltas
                )
            if not np.isfinite(hessian).all():
                raise ValueError(
                    "the logistic regression met a feature too large to be squared"
                )
            weights[accepted] += steps[accepted]
            objective[accepted], gradient[accepted] = (
                trial.objective[accepted],
                trial.gradient[accepted],
            )
            steps *= 0.5 if iteration else 0.0
            steps[accepted] = -np.einsum(
                "fij,fj->fi", invert_hessians(hessian[accepted]), gradient[accepted]
            )

            previous_decrease = predicted_decrease
            predicted_decrease = -(steps * gradient).sum(axis=1) / 2
            recompute = ~accepted | (
                predicted_decrease >= reuse_below * previous_decrease
            )
            # Do not declare convergence from a reused Hessian that was just flagged for recomputation.
            converged = (
                accepted
                & ~(reused & recompute)
                & (predicted_decrease <= self.tolerance * objective)
            )
            # A predicted decrease larger than the objective means the reused Hessian missed an
            # outlier, so skip the step and recompute the Hessian.
            steps[reused & (predicted_decrease > objective)] = 0.0
            objective[reused & (predicted_decrease > objective)] *= 1 + 1e-9
            weights[converged] += steps[converged]
            objective[converged] -= predicted_decrease[converged]
            active &= ~converged
            if not active.any():
                break
        return _ConvergenceState(weights, objective, hessian, active.sum())

    def _ridge(self, training: TrainingSet) -> np.ndarray:
        return np.append(np.full(len(training.inputs), self.penalty), 0.0)

    def derivatives(
        self,
        training: TrainingSet,
        weights: np.ndarray,
        active: np.ndarray,
        with_hessian: np.ndarray,
    ) -> Derivatives:
        """Compute the objective, gradient and Hessian of all fits in one aggregation.

        Results not requested through ``active`` or ``with_hessian`` contain only the penalty term.
        """
        num_weights = weights.shape[1]

        def sum_block(block: TrainingBlock) -> np.ndarray:
            return _sum_block_derivatives(
                block, weights[block.fits], with_hessian[block.fits]
            )

        totals = sum_by_fit(
            training, 1 + num_weights + num_weights * num_weights, sum_block, active
        )
        loss = totals[:, 0]
        gradient = totals[:, 1 : 1 + num_weights]
        hessian = totals[:, 1 + num_weights :].reshape(-1, num_weights, num_weights)

        ridge = self._ridge(training)
        return Derivatives(
            loss + weights**2 @ ridge / 2,
            gradient + weights * ridge,
            hessian + np.diag(ridge),
        )


def with_residuals(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add each row's log ``_loss`` under its ``_weights``, and its derivatives w.r.t. the log-odds."""
    return (
        df.selectExpr("*", f"{_log_odds_sql(inputs)} AS _z")
        .selectExpr("*", "exp(-abs(_z)) AS _odds")
        .selectExpr(
            "*",
            "log1p(_odds) + greatest(_z, 0D) - _label * _z AS _loss",
            "if(_z < 0, _odds, 1D) / (1 + _odds) - _label AS _residual",
            "_odds / ((1 + _odds) * (1 + _odds)) AS _curvature",
        )
    )


def invert_hessians(hessians: np.ndarray) -> np.ndarray:
    """Invert symmetric matrices whose features may differ in scale by many orders of magnitude."""
    scale = np.sqrt(np.diagonal(hessians, axis1=-2, axis2=-1))
    scale = np.where(scale > 0, scale, 1.0)
    scales = scale[..., :, None] * scale[..., None, :]
    return np.linalg.inv(hessians / scales + 1e-14 * np.eye(scale.shape[-1])) / scales


def _sum_block_derivatives(
    block: TrainingBlock, weights: np.ndarray, with_hessian: np.ndarray
) -> np.ndarray:
    """Sum the log loss, gradient and, if requested, flattened Hessian for each fit in a block."""
    # Flip signs by label so that the weighted sum gives the log-odds of the incorrect label.
    signed_x = np.empty((len(block.x) + 1, len(block.labels)))
    signed_x[-1] = 1 - 2 * block.labels
    np.multiply(block.x, signed_x[-1], out=signed_x[:-1])
    z = weights @ signed_x
    losses = np.zeros(len(z))
    if (z > _MAX_LOG_ODDS).any():
        losses += np.maximum(z - _MAX_LOG_ODDS, 0).sum(axis=1)
        np.minimum(z, _MAX_LOG_ODDS, out=z)
    odds = np.exp(z, out=z)
    denominators = odds + 1
    error_probs = np.divide(odds, denominators, out=odds)
    hessians = np.zeros((len(z), len(signed_x) ** 2))
    for i in np.flatnonzero(with_hessian):
        hessians[i] = (
            signed_x * (error_probs[i] / denominators[i]) @ signed_x.T
        ).ravel()
    losses += np.log(denominators, out=denominators).sum(axis=1)
    return np.column_stack([losses, error_probs @ signed_x.T, hessians])


def _bfgs_update(
    hessians: np.ndarray, steps: np.ndarray, gradient_deltas: np.ndarray
) -> np.ndarray:
    """Return the Hessians updated by BFGS to match the ``gradient_deltas`` along the ``steps``."""

    def rank_one_term(vectors: np.ndarray) -> np.ndarray:
        curvature = (vectors * steps).sum(axis=1)[:, None, None]
        return (
            vectors[:, :, None]
            * vectors[:, None, :]
            / np.where(curvature > 0, curvature, np.inf)
        )

    return (
        hessians
        + rank_one_term(gradient_deltas)
        - rank_one_term(np.einsum("fij,fj->fi", hessians, steps))
    )


def _log_odds_sql(inputs: Sequence[str]) -> str:
    products = (f"_weights[{i}] * {name}" for i, name in enumerate(inputs))
    return " + ".join([*products, f"_weights[{len(inputs)}]"])
