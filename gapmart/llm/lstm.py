"""A bidirectional LSTM for sequence labeling, implemented in NumPy.

Sequences are concatenated into one matrix and delimited by offsets. Each time step processes the
next item of every sequence that is still active, so no padding or truncation is needed.
"""

from typing import NamedTuple

import numpy as np

from gapmart.llm.batches import lengths_to_offsets

UNLABELLED = -1

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


class BiLSTM(NamedTuple):
    """Network weights. The first axis of each array is the direction (forward, backward).

    The four blocks of gate columns are the input, forget and output gates and the cell candidate.
    """

    from_input: np.ndarray
    from_state: np.ndarray
    bias: np.ndarray
    readout: np.ndarray


class _StepCache(NamedTuple):
    """Values from one time step, cached for backpropagation."""

    rows: np.ndarray
    state_before: np.ndarray
    cell_before: np.ndarray
    gates: np.ndarray
    squashed_cell: np.ndarray


def predict_log_odds(
    network: BiLSTM,
    inputs: np.ndarray,
    offsets: np.ndarray,
    cache: list[_StepCache] | None = None,
) -> np.ndarray:
    """Return each item's log odds of label 1, conditioned on its entire sequence."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first_rows = offsets[:-1][order]
    last_rows = offsets[1:][order] - 1
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))

    hidden_size = network.from_state.shape[1]
    state = cell = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
    logits = np.zeros((2, len(inputs)), inputs.dtype)
    for step, n_active in enumerate(active_counts):
        rows = np.stack([first_rows[:n_active] + step, last_rows[:n_active] - step])
        prev_state = state[:, :n_active]
        prev_cell = cell[:, :n_active]
        preactivations = (
            inputs[rows] @ network.from_input
            + prev_state @ network.from_state
            + network.bias
        )
        gates = np.tanh(preactivations)
        input_gate, forget_gate, output_gate, candidate = _split_gate_activations(gates)
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        state = output_gate * tanh_cell
        logits[[[0], [1]], rows] = (state @ network.readout)[..., 0]
        if cache is not None:
            cache.append(_StepCache(rows, prev_state, prev_cell, gates, tanh_cell))
    return logits.sum(axis=0)


def compute_gradients(
    network: BiLSTM, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> BiLSTM:
    """Return the gradient of the mean logistic loss. Unlabelled items contribute zero."""
    cache = []
    probs = 0.5 + 0.5 * np.tanh(predict_log_odds(network, inputs, offsets, cache) / 2)
    d_logits = ((probs - labels) * (labels != UNLABELLED) / len(labels)).astype(
        inputs.dtype
    )

    d_from_input, d_from_state, d_bias, d_readout = map(np.zeros_like, network)
    shape = (2, len(offsets) - 1, network.from_state.shape[1])
    d_next_state = np.zeros(shape, inputs.dtype)
    d_next_cell = np.zeros(shape, inputs.dtype)
    for rows, prev_state, prev_cell, gates, tanh_cell in reversed(cache):
        n_active = rows.shape[1]
        d_logit = d_logits[rows][..., None]
        input_gate, forget_gate, output_gate, candidate = _split_gate_activations(gates)
        d_state = d_next_state[:, :n_active] + d_logit * network.readout.swapaxes(1, 2)
        d_cell = d_next_cell[:, :n_active] + d_state * output_gate * (1 - tanh_cell**2)
        d_gates = [
            d_cell * candidate / 2,
            d_cell * prev_cell / 2,
            d_state * tanh_cell / 2,
        ]
        d_preactivations = np.concatenate([*d_gates, d_cell * input_gate], axis=2) * (
            1 - gates**2
        )
        d_from_input += inputs[rows].swapaxes(1, 2) @ d_preactivations
        d_from_state += prev_state.swapaxes(1, 2) @ d_preactivations
        d_bias += d_preactivations.sum(axis=1, keepdims=True)
        d_readout += (output_gate * tanh_cell).swapaxes(1, 2) @ d_logit
        d_next_state[:, :n_active] = d_preactivations @ network.from_state.swapaxes(
            1, 2
        )
        d_next_cell[:, :n_active] = d_cell * forget_gate
    return BiLSTM(d_from_input, d_from_state, d_bias, d_readout)


def init_network(input_size: int, hidden_size: int, rng: np.random.Generator) -> BiLSTM:
    shapes = [
        (input_size, 4 * hidden_size),
        (hidden_size, 4 * hidden_size),
        (1, 4 * hidden_size),
        (hidden_size, 1),
    ]
    return BiLSTM(
        *[rng.normal(0, 0.1, (2, *shape)).astype(np.float32) for shape in shapes]
    )


def fit_network(
    sequences: list[np.ndarray],
    labels: list[np.ndarray],
    hidden_size: int = 24,
    epochs: int = 8,
) -> BiLSTM:
    """Train with Adam on length-bucketed batches, using a fixed seed."""
    rng = np.random.default_rng(0)
    network = init_network(sequences[0].shape[1], hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    lengths = np.array([len(sequence) for sequence in sequences])

    batches = []
    for _ in range(epochs):
        by_length = np.argsort(lengths * rng.uniform(1, 1.5, len(lengths)))
        buckets = np.array_split(by_length, len(lengths) // _BATCH_SIZE + 1)
        batches += [buckets[i] for i in rng.permutation(len(buckets))]

    for step, batch in enumerate(batches):
        inputs, targets = (
            np.concatenate([arrays[i] for i in batch]) for arrays in (sequences, labels)
        )
        grads = compute_gradients(
            network, inputs, lengths_to_offsets(lengths[batch]), targets
        )
        learning_rate = _LEARNING_RATE * (1 - step / len(batches))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= learning_rate * (
                m / (np.sqrt(v) + 1e-7) + _WEIGHT_DECAY * weights
            )
    return network


def _split_gate_activations(gates: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split tanh activations into three gates in [0, 1] and the cell candidate in [-1, 1]."""
    n = gates.shape[2] // 4
    sigmoids = 0.5 + 0.5 * gates[..., : 3 * n]
    return (
        sigmoids[..., :n],
        sigmoids[..., n : 2 * n],
        sigmoids[..., 2 * n :],
        gates[..., 3 * n :],
    )
