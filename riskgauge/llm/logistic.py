"""Logistic regression on a sample that fits in memory."""

import numpy as np

from riskgauge.llm.arrays import sigmoid

_NEWTON_STEPS = 15


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit feature weights to binary labels with Newton's method; all zeros for empty input."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        gradient = (labels - probabilities) @ features - ridge * weights
        weights += np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
    return weights
