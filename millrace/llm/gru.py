"""A bidirectional gated recurrent unit (GRU) network that labels each byte of fixed-width windows.

Both directions are computed in the same array operations. The activation is softsign, which NumPy
computes several times faster than tanh. Window arrays have shape (position, window).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millrace.llm.learning import softmax

# UTF-8 never uses this byte. Its input weights stay zero, so padding leaves a zero state unchanged.
PADDING = 0xFF


class GRUWeights(NamedTuple):
    """GRU parameters. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # (gate, direction * 256 + byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)


def init_weights(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> GRUWeights:
    """Initialise small random weights, biasing update gates towards retaining the hidden state."""
    inputs = rng.normal(0, 0.3, (3, 2 * 256, hidden_size))
    inputs[0] -= 1
    inputs[:, PADDING::256] = 0
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
    return GRUWeights(
        *(
            a.astype(np.float32)
            for a in (inputs, recurrent, outputs, np.zeros(num_labels))
        )
    )


def predict_probabilities(weights: GRUWeights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, position, window), with zeros at padded positions."""
    return _apply_output_layer(weights, _run(weights, _input_indices(windows))) * (
        windows != PADDING
    )


def compute_gradients(
    weights: GRUWeights, windows: np.ndarray, labels: np.ndarray
) -> GRUWeights:
    """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
    input_ids, cache = _input_indices(windows), []
    states = _run(weights, input_ids, cache)
    valid_mask = windows != PADDING
    d_logits = _apply_output_layer(weights, states)
    d_logits[labels, :, np.arange(len(labels))] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    d_scores = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(d_logits), -1)
    d_states = (d_scores.swapaxes(1, 2) @ weights.outputs).reshape(states.shape)

    d_recurrent = np.zeros_like(weights.recurrent)
    d_input_proj = np.empty((3, *input_ids.shape, states.shape[-1]), states.dtype)
    d_state = np.zeros_like(states[:, 0])
    for position in reversed(range(len(input_ids))):
        prev_state, (update, reset), candidate_proj, candidate = cache[position]
        d_state += d_states[:, position]
        d_candidate = d_state * update * _softsign_derivative(candidate)
        d_update = (
            d_state
            * (candidate - prev_state)
            * _softsign_derivative(2 * update - 1)
            / 2
        )
        d_reset = d_candidate * candidate_proj * _softsign_derivative(2 * reset - 1) / 2
        d_input_proj[:, position] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ weights.recurrent.swapaxes(2, 3)
        ).sum(0)

    d_inputs = np.empty_like(weights.inputs)
    for gate, unit in np.ndindex(3, states.shape[-1]):
        d_inputs[gate, :, unit] = np.bincount(
            input_ids.ravel(), d_input_proj[gate, ..., unit].ravel(), 512
        )
    d_inputs[:, PADDING::256] = 0
    d_outputs = d_scores @ states.reshape(2, -1, states.shape[-1])
    return GRUWeights(d_inputs, d_recurrent, d_outputs, d_logits.sum((1, 2)))


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _run(
    weights: GRUWeights, input_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return hidden states of shape (direction, step, window, unit).

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    seq_len, _, batch_size = input_ids.shape
    states = np.empty(
        (2, seq_len, batch_size, weights.inputs.shape[-1]), weights.inputs.dtype
    )
    state = np.zeros_like(states[:, 0])
    for position in range(seq_len):
        input_proj = weights.inputs.take(input_ids[position], axis=1)
        hidden_proj = state @ weights.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _softsign_inplace(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        _softsign_inplace(candidate)
        if cache is not None:
            cache.append((state, gates, hidden_proj[2], candidate))
        next_state = candidate - state
        next_state *= gates[0]
        next_state += state
        states[:, position] = state = next_state
    return states


def _apply_output_layer(weights: GRUWeights, states: np.ndarray) -> np.ndarray:
    _, seq_len, batch_size, hidden_size = states.shape
    scores = weights.outputs @ states.reshape(2, -1, hidden_size).swapaxes(1, 2)
    forward, backward = scores.reshape(2, -1, seq_len, batch_size)
    return softmax(forward + backward[:, ::-1] + weights.bias[:, None, None], axis=0)


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply softsign in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activations))
