"""Gradient descent optimizer for the small neural networks trained in this package."""

from collections.abc import Sequence

import numpy as np


class AdamW:
    """Adam optimizer (Kingma and Ba) with decoupled weight decay. Parameters are updated in place."""

    def __init__(self, parameters: Sequence[np.ndarray], weight_decay: float = 0.0):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._decay = weight_decay
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= learning_rate * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
                + self._decay * parameter
            )
