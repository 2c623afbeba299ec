"""Logistic regression on small dense matrices, for models that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_softmax(features: np.ndarray, classes: np.ndarray, n_classes: int, l2: float = 1e-4,
                steps: int = 300) -> np.ndarray:
    """Weights (features + 1, classes), the last row being the bias, by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    target = np.eye(n_classes, dtype=x.dtype)[classes]
    rate = 2.0 / max(float((x ** 2).sum(axis=1).mean()), 1e-9)
    weights = np.zeros((x.shape[1], n_classes), x.dtype)
    ahead = weights
    for step in range(steps):
        gradient = x.T @ (softmax(x @ ahead) - target) / len(x) + l2 * ahead
        moved = ahead - rate * gradient
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights
