"""Gradient descent utilities for the small NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates ``weights`` in place."""

    def __init__(self, weights: Weights, decay: float = 0.0) -> None:
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] *= 1 - rate * self._decay
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def linear_decay_schedule(initial_rate: float, n_steps: int) -> list[float]:
    """Return learning rates that decay linearly from ``initial_rate`` towards zero."""
    return np.linspace(initial_rate, 0, n_steps, endpoint=False).tolist()


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    return (rng.standard_normal((fan_in, fan_out)) / fan_in**0.5).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
