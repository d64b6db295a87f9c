"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated into a single matrix and passed with their lengths. Each timestep processes all of them
together, without padding, so memory is proportional to the number of elements however much the lengths vary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_DIRECTIONS = np.array([[0], [1]])


class Batch(NamedTuple):
    vectors: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


class Labeller(NamedTuple):
    """Model weights: an input embedding, four gates per direction, and an output layer over the embedding and both
    hidden states."""

    embedding: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray


def init_labeller(
    input_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Labeller:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    # Initialise the forget gate biases to 1 so that the gates start open.
    bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), hidden_dim), (2, 1, 1))
    return Labeller(
        init_weights(input_dim, hidden_dim),
        init_weights(2, 2 * hidden_dim, 4 * hidden_dim),
        bias,
        init_weights(3 * hidden_dim),
    )


def predict_logits(
    model: Labeller, vectors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the logit for each element, conditioned on its whole sequence."""
    return _forward_states(model, vectors, lengths) @ model.output


def compute_gradients(model: Labeller, batch: Batch) -> Labeller:
    """Compute the gradient of the mean cross-entropy loss for every weight, using backpropagation through time."""
    tape: list[tuple] = []
    states = _forward_states(model, batch.vectors, batch.lengths, tape)
    d_logits = (_sigmoid(states @ model.output) - batch.labels) / len(states)
    d_embedded, *d_directions = np.hsplit(np.outer(d_logits, model.output), 3)
    d_outputs = np.stack(d_directions)
    hidden_dim = d_embedded.shape[1]

    d_gates = np.zeros_like(model.gates)
    d_bias = np.zeros_like(model.gate_bias)
    d_hidden, d_cell_next = np.zeros(
        (2, 2, len(batch.lengths), hidden_dim), states.dtype
    )
    for (
        rows,
        inputs,
        (input_gate, forget_gate, output_gate),
        candidate,
        prev_cell,
        tanh_cell,
    ) in reversed(tape):
        active = np.s_[:, : rows.shape[1]]
        d_output = d_outputs[_DIRECTIONS, rows] + d_hidden[active]
        d_cell = d_cell_next[active] + d_output * output_gate * (1 - tanh_cell**2)
        d_preactivations = np.concatenate(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_output * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        d_gates += inputs.mT @ d_preactivations
        d_bias += d_preactivations.sum(axis=1, keepdims=True)
        d_inputs = d_preactivations @ model.gates.mT
        for direction in range(2):
            d_embedded[rows[direction]] += d_inputs[direction, :, :hidden_dim]
        d_hidden[active], d_cell_next[active] = (
            d_inputs[..., hidden_dim:],
            d_cell * forget_gate,
        )
    return Labeller(
        batch.vectors.T @ (d_embedded * (1 - states[:, :hidden_dim] ** 2)),
        d_gates,
        d_bias,
        d_logits @ states,
    )


def fit(
    batches: Sequence[Batch],
    hidden_dim: int,
    epochs: int,
    seed: int,
    learning_rate: float = 0.02,
) -> Labeller:
    """Train with the Adam optimiser, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    model = init_labeller(batches[0].vectors.shape[1], hidden_dim, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, start=1):
        step_size = (
            learning_rate
            * (1 - step / len(batch_order))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            model, compute_gradients(model, batches[batch_index]), moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the active sequences at each timestep, longest sequence first."""
    longest_first = np.argsort(-lengths, kind="stable")
    ends = lengths.cumsum()[longest_first]
    lengths = lengths[longest_first]
    start_rows = np.stack([ends - lengths, ends - 1])
    for step, n_active in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        yield start_rows[:, :n_active] + [[step], [-step]]


def _forward_states(
    model: Labeller, vectors: np.ndarray, lengths: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return each element's embedding and both hidden states. ``tape`` records activations for backpropagation."""
    embedded = np.tanh(vectors @ model.embedding)
    hidden_dim = embedded.shape[1]
    outputs = np.zeros((2, len(vectors), hidden_dim), embedded.dtype)
    hidden = cell = np.zeros((2, len(lengths), hidden_dim), embedded.dtype)
    for rows in _timestep_indices(lengths):
        active = np.s_[:, : rows.shape[1]]
        inputs = np.concatenate([embedded[rows], hidden[active]], axis=2)
        prev_cell = cell[active]
        preactivations = inputs @ model.gates + model.gate_bias
        gates = _sigmoid(preactivations[..., : 3 * hidden_dim])
        candidate = np.tanh(preactivations[..., 3 * hidden_dim :])
        input_gate = gates[..., :hidden_dim]
        forget_gate = gates[..., hidden_dim : 2 * hidden_dim]
        output_gate = gates[..., 2 * hidden_dim :]
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        outputs[_DIRECTIONS, rows] = hidden = output_gate * tanh_cell
        if tape is not None:
            tape.append(
                (
                    rows,
                    inputs,
                    (input_gate, forget_gate, output_gate),
                    candidate,
                    prev_cell,
                    tanh_cell,
                )
            )
    return np.hstack([embedded, *outputs])
