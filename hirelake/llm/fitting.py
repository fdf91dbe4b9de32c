"""Numerical helpers for models with a few dozen weights."""

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective,
    initial_weights: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Use BFGS to find the weights that minimize a smooth convex ``objective``, which returns (value, gradient)."""
    weights = initial_weights.astype(float)
    inverse_hessian = np.eye(len(initial_weights))
    value, gradient = objective(weights)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < tolerance:
            break
        step = -inverse_hessian @ gradient
        while (trial := objective(weights + step))[0] > value + 1e-4 * (
            gradient @ step
        ) + 1e-14:
            step /= 2
        gradient_delta = trial[1] - gradient
        weights, (value, gradient) = weights + step, trial
        if step @ gradient_delta <= 0:
            break
        update_matrix = np.eye(len(initial_weights)) - np.outer(
            step, gradient_delta
        ) / (step @ gradient_delta)
        inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
    return weights
