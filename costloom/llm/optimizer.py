"""The Adam optimizer used to train the small models in this package."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
):
    """Update `weights` in place with Adam. The learning rate decays linearly over the second half of the steps."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grad_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
