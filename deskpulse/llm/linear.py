"""A small logistic regression for bounded training samples."""

from __future__ import annotations

import numpy as np

#: Weight of the squared coefficients in the loss, per row.
RIDGE = 1e-5
STEPS = 400


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients, the last one constant, by accelerated gradient steps; all rows count alike."""
    x = np.hstack((x, np.ones((len(x), 1), x.dtype))).astype(np.float32)
    vector = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest eigenvalue bounds the curvature
        vector = x.T @ (x @ vector)
        vector /= max(np.linalg.norm(vector), 1e-12)
    step = 1 / (0.3 * np.linalg.norm(x @ vector) ** 2 / len(x) + RIDGE)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    ridge = np.full(x.shape[1], RIDGE, np.float32)
    ridge[-1] = 0
    for k in range(STEPS):
        slope = x.T @ (sigmoid(x @ ahead) - y).astype(np.float32) / len(x) + ridge * ahead
        last, weights = weights, (ahead - step * slope).astype(np.float32)
        ahead = weights + k / (k + 3) * (weights - last)
    return weights


def predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])
