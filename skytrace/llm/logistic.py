"""Logistic regression on a bounded sample, with calibrated outputs."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9
_WEAK_PENALTY = 1e-3


@dataclass(frozen=True)
class Linear:
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def then(self, calibrator: "Linear") -> "Linear":
        """Compose this model with a single-feature ``calibrator`` applied to its output."""
        (slope,) = calibrator.weights
        return Linear(self.weights * slope, float(self.bias * slope + calibrator.bias))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float | np.ndarray
) -> Linear:
    """Minimise log loss plus an L2 ``penalty`` on each weight, using damped Newton steps."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.broadcast_to(penalty, features.shape[1]), _WEAK_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (probs - targets) + penalties * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            gradient @ step > _TOLERANCE and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights -= step
        if gradient @ step <= _TOLERANCE:
            break
    return Linear(weights[:-1], float(weights[-1]))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Linear:
    """Fit a Platt scaling model that maps columns of held-out scores to log-odds.

    Labels are smoothed to avoid overconfidence when the scores perfectly separate the classes
    (Platt, "Probabilistic outputs for support vector machines", 1999).
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(scores, targets, _WEAK_PENALTY)
