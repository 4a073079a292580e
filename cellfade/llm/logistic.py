"""Logistic regression for in-memory samples with a small number of features."""

import numpy as np

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 40


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression coefficients by damped Newton steps, L2-regularized towards ``prior``."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        deviation = coefficients - prior
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _RIDGE_PENALTY / 2 * deviation @ deviation
        )

    coefficients = prior
    for _ in range(_NEWTON_STEPS):
        probs = logistic(features @ coefficients)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (labels - probs))
            - _RIDGE_PENALTY * (coefficients - prior),
        )
        coefficients = min(
            (coefficients + step / 4**damping for damping in range(8)), key=loss
        )
    return coefficients
