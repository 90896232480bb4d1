"""Small convex fits on the bounded samples that models are trained on."""

from __future__ import annotations

import numpy as np

from pressbox.functions.shipping import ship_by_value

ship_by_value(__name__)


def logistic(features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 50) -> np.ndarray:
    """Weights of least logistic loss with a quadratic penalty, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = sigmoid(features @ weights)
        slope = features.T @ (chance - targets) + penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        # A bounded step keeps the method stable on separable samples.
        weights = weights - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def squared_hinge(features: np.ndarray, signs: np.ndarray, costs: np.ndarray, penalty: float = 1.0,
                  steps: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``signs`` are 1 or -1."""
    weights = np.zeros(features.shape[1])
    active = np.ones(len(features), bool)
    for _ in range(steps):
        rows, cost = features[active], costs[active]
        weights = np.linalg.solve(penalty * np.eye(len(weights)) + (rows * cost[:, None]).T @ rows,
                                  rows.T @ (cost * signs[active]))
        now = signs * (features @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))
