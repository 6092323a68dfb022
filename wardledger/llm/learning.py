"""Shared utilities for the small models in this package."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Update the parameters in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= np.sqrt(1 - 0.999**self._taken) / (1 - 0.9**self._taken)
        state = zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        )
        for parameter, first_moment, second_moment, gradient in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
