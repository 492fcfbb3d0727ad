"""Logistic regression for model calibration on small, pre-aggregated tables."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float | np.ndarray,
) -> np.ndarray:
    """Fit coefficients to ``targets`` in [0, 1] using Newton's method with step halving.

    ``ridge`` is the positive precision of a normal prior, either a scalar or one per coefficient.
    """
    ridge = np.broadcast_to(ridge, features.shape[1])

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ridge @ coefficients**2 / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - targets)) + ridge * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients
