"""Numerical routines for fitting a small model to a bounded sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping weights to the lower bound ``lowest``."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(weights - rate * (1 - step / (steps + 1)) * update, lowest)
    return weights
