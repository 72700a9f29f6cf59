"""Optimizers for small models fitted on bounded samples or aggregates."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Objective, initial_params: np.ndarray, iterations: int, tolerance: float
) -> np.ndarray:
    """Minimize a smooth convex ``objective``, which returns its value and gradient, with L-BFGS.

    Stops early when a step's relative improvement is at most ``tolerance``.
    """
    params, history = initial_params, deque(maxlen=8)
    loss, grad = objective(params)
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(grad), 1.0)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        for _ in range(30):
            new_loss, new_grad = objective(params + direction)
            if new_loss <= loss + 1e-4 * grad @ direction:
                break
            direction = direction / 2
        else:
            return params
        if direction @ (new_grad - grad) > 0:
            history.append((direction, new_grad - grad))
        improvement = loss - new_loss
        params = params + direction
        loss = new_loss
        grad = new_grad
        if improvement <= tolerance * abs(loss):
            break
    return params


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit the coefficients of a weighted logistic regression. ``targets`` may be probabilities."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        grad = (sample_weights * (sigmoid(log_odds) - targets)) @ features
        return (
            log_loss + ridge * coefficients @ coefficients / 2,
            grad + ridge * coefficients,
        )

    return minimize(
        objective, np.zeros(features.shape[1]), iterations=500, tolerance=1e-12
    )
