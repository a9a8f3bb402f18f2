"""Logistic regression for a training set of bounded size."""

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS, TOLERANCE = 25, 1e-3


@dataclass(frozen=True)
class Linear:
    """A linear model that predicts log odds from features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of `features`."""
        return features @ self.weights + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Linear":
        """Return a model calibrated on held-out data using Platt scaling (Platt, 1999)."""
        calibrator = fit_logistic(
            self.log_odds(features)[:, None], smooth_labels(labels), penalty=0.01
        )
        return Linear(
            self.weights * calibrator.weights[0],
            self.bias * calibrator.weights[0] + calibrator.bias,
        )


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float) -> Linear:
    """Fit an L2-regularised logistic regression on standardised features using Newton's method.

    An empty training set returns a model that always predicts a probability of 0.5.
    """
    if not len(labels):
        return Linear(np.zeros(features.shape[1]), 0.0)
    design = np.hstack((features, np.ones((len(labels), 1))), dtype=np.float32)
    mean = design[:, :-1].mean(axis=0)
    std = design[:, :-1].std(axis=0)
    # Floor the standard deviation to avoid amplifying features that are nearly constant in the training set.
    std = np.maximum(std, 0.1 * std.mean() + 1e-4)
    design[:, :-1] -= mean
    design[:, :-1] /= std
    penalties = np.append(np.full(len(mean), penalty), 0.01)
    weights = np.zeros(len(mean) + 1)
    for _ in range(MAX_NEWTON_STEPS):
        probs = probability(design @ weights.astype(np.float32))
        gradient = design.T @ (probs - labels).astype(np.float32) + penalties * weights
        weighted_design = design * np.sqrt(probs * (1 - probs) + 1e-4)[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        weights -= step
        if step @ gradient < TOLERANCE * len(labels):
            break
    return Linear(weights[:-1] / std, float(weights[-1] - weights[:-1] @ (mean / std)))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth 0/1 labels with Laplace's rule of succession to avoid overconfidence on small, separable datasets."""
    n_positive = labels.sum()
    return np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities using an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
