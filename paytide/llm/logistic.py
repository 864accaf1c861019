"""Logistic regression for calibrating scores on small, bounded samples."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the coefficients that minimise L2-regularised log loss, using damped Newton steps.

    ``targets`` may be probabilities. To fit an intercept, include a constant feature.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        sample_losses = np.logaddexp(0, log_odds) - targets * log_odds
        return weights @ sample_losses + penalty * candidate @ candidate / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - targets)) + penalty * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(coefficients)), gradient)
        if gradient @ step < _TOLERANCE:
            break
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients
