"""Shared utilities for the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `parameters` in place; the learning rate decays linearly to 0."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for param, (mean, mean_sq), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.05 * (gradient**2 - mean_sq)
            param -= (
                rate
                * mean
                / (1 - 0.9**self._taken)
                / (np.sqrt(mean_sq / (1 - 0.95**self._taken)) + 1e-8)
            )
