"""Shared utilities for the small neural models in this package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    probabilities = np.exp(logits - logits.max(axis, keepdims=True))
    probabilities /= probabilities.sum(axis, keepdims=True)
    return probabilities


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning rate linearly to zero."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, gradient_fn(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
