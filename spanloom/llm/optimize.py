"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimise a function given its `gradient`, using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    weights = initial_weights.copy()
    first_moment = np.zeros(len(initial_weights))
    second_moment = np.zeros(len(initial_weights))
    for step in range(1, steps + 1):
        grad = gradient(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - (step - 1) / steps) * direction
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
