"""Turning a score into a probability."""

from __future__ import annotations

import numpy as np


def fit_logistic(values: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (the constant first) of a logistic regression with a penalty
    on all but the constant, by Newton's method."""
    rows = np.column_stack([np.ones(len(values)), values])
    penalty = np.diag([1e-6, *[ridge] * (rows.shape[1] - 1)])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = sigmoid(rows @ weights)
        step = np.linalg.solve(rows.T @ (rows * (chance * (1 - chance))[:, None]) + penalty,
                               rows.T @ (labels - chance) - penalty @ weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
