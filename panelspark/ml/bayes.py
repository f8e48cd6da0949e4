"""Gaussian naive Bayes. All fits share one aggregation for means and one for variances."""

from dataclasses import dataclass

import numpy as np

from panelspark.ml.learner import TrainingBlock, Models, TrainingSet, expit, sum_by_fit

# Probabilities and relative standard deviations below this threshold are treated as 0.
_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class BayesModels(Models):
    """Per-class row counts (``rows``), feature means and feature variances for labels 0 and 1."""

    rows: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def probabilities(self, fit: int, x: np.ndarray) -> np.ndarray:
        means = self.means[fit]
        variances = self.variances[fit]
        (intercept,) = np.diff(
            np.log(self.rows[fit]) - np.log(variances).sum(axis=1) / 2
        )
        squared_z_scores = (x - means[:, :, None]) ** 2 / variances[:, :, None]
        # Subtract per feature, so a feature distributed the same in both classes cancels exactly.
        log_odds = sum((squared_z_scores[0] - squared_z_scores[1]) / 2, intercept)
        proba = expit(np.where(np.isnan(log_odds), 0.0, log_odds))
        return np.where(proba < _EPSILON, 0.0, proba)


@dataclass(frozen=True)
class GaussianBayes:
    """Naive Bayes that adds ``smoothing`` times the largest feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, training: TrainingSet) -> BayesModels:
        counts, means, variances = _compute_class_moments(training)
        priors = counts / counts.sum(axis=1, keepdims=True)
        overall_mean = means[:, 0] + (priors * (means - means[:, :1])).sum(axis=1)
        overall_var = (priors * (variances + (means - overall_mean[:, None]) ** 2)).sum(
            axis=1
        )
        if (np.sqrt(overall_var) <= _EPSILON * np.abs(overall_mean)).all(axis=1).any():
            raise ValueError(
                "naive Bayes needs at least one feature that is not constant"
            )
        smoothed_var = (
            variances + self.smoothing * overall_var.max(axis=1)[:, None, None]
        )
        return BayesModels(counts[:, :, 0], means, smoothed_var)


def _compute_class_moments(
    training: TrainingSet,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row counts, feature means and feature variances, indexed by fit and label."""

    def split_by_label(block: TrainingBlock) -> list[np.ndarray]:
        return [block.x.compress(block.labels == label, axis=1) for label in (0, 1)]

    def count_and_sum(block: TrainingBlock) -> np.ndarray:
        return np.ravel([[x.shape[1], *x.sum(axis=1)] for x in split_by_label(block)])

    def sum_squared_deviations(block: TrainingBlock) -> np.ndarray:
        """Sum squared deviations from the block mean once, then correct for each fit's mean."""
        class_sums = []
        for label, x in enumerate(split_by_label(block)):
            block_mean = x.sum(axis=1) / max(x.shape[1], 1)
            correction = x.shape[1] * (block_mean - means[block.fits, label]) ** 2
            class_sums.append(((x - block_mean[:, None]) ** 2).sum(axis=1) + correction)
        return np.hstack(class_sums)

    n_features = len(training.inputs)
    totals = sum_by_fit(training, 2 * (1 + n_features), count_and_sum).reshape(
        -1, 2, 1 + n_features
    )
    counts = totals[:, :, :1].astype(np.int64)
    means = totals[:, :, 1:] / counts
    return (
        counts,
        means,
        sum_by_fit(training, 2 * n_features, sum_squared_deviations).reshape(
            means.shape
        )
        / counts,
    )
