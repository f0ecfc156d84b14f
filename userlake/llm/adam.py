"""Adam optimizer (Kingma and Ba, ICLR 2015) with linear learning rate decay, for the small neural networks."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimise(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place. Each call to ``gradient_fn`` returns their gradients on a new mini-batch."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, n_steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - (step - 1) / n_steps)
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradient_fn(), strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
