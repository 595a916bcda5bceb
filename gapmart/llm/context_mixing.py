"""Vectorized logistic context mixing over arrays of byte windows.

A window packs a byte and its preceding bytes into one integer, with the newest byte most
significant. That byte's eight bits are predicted sequentially (Mahoney, "Adaptive weighing of
context models for lossless data compression", 2005):

1. Each context order looks up, by exact context key, how often each bit value has followed.
2. The log odds of all orders are combined in a weighted sum, with weights selected by a gate.
3. A probability map calibrates the sum.

Log odds always refer to the observed bit. Every step is symmetric in the two bit values, so the
probabilities of all 256 bytes still sum to 1.
"""

import copy
from typing import NamedTuple

import numpy as np
import pandas as pd

from gapmart.llm.batches import lengths_to_offsets, mix64

# Number of preceding bytes each predictor is conditioned on.
CONTEXT_ORDERS = (1, 2, 3, 5)
CONTEXT_BYTES = max(CONTEXT_ORDERS)

# A bucket stores one context's nibble counts as a binary tree in heap layout: node 1 holds the
# total, nodes 16 to 31 the per-nibble counts, and each internal node the sum of its two children.
NIBBLE_VALUES = 16
MAX_BUCKET_TOTAL = 65_000
_NIBBLE_TREE_PATHS = (np.arange(NIBBLE_VALUES) + NIBBLE_VALUES) >> np.arange(4, -1, -1)[
    :, None
]
_LOG_COUNT = np.log(np.arange(1 << 16) + 0.25).astype(np.float32)

# Memory used by `ContextCounts` per context key and per bucket.
BYTES_PER_KEY = 12
BYTES_PER_BUCKET = 64

# A gate combines the bit position with the two longest contexts' counts, quantized to four levels.
_CONFIDENCE_LEVELS = np.digitize(np.arange(1 << 16), [1, 4, 32]).astype(np.uint8)
NUM_GATES = 8 * 4 * 4

# The probability map covers log odds from -16 to 16 in calibration bins of width 1/16.
_BINS_PER_LOGIT = 16
_CENTER_BIN = 256
NUM_CALIBRATION_BINS = 2 * _CENTER_BIN + 1
_BIN_PROBABILITY = 1 / (
    1 + np.exp((_CENTER_BIN - np.arange(NUM_CALIBRATION_BINS)) / _BINS_PER_LOGIT)
)
_BIN_ERROR = (1 - _BIN_PROBABILITY).astype(np.float32)
_CALIBRATION_PRIOR_BITS = 200

_BATCH_WINDOWS = 4096
_PRIOR_PRECISION = 4.0

# During scoring, each text's own weights get a gradient update every `_STEP_BYTES` bytes.
_STEP_BYTES = 128
_LEARNING_RATE = 0.0015
_TEXTS_PER_BATCH = 32
_FLOAT32X8_DTYPE = np.dtype("V32")


class ContextCounts:
    """Lookup table of count buckets by context. Full keys are compared, so there are no collisions."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, cells: np.ndarray):
        """Key i maps to the next `sizes[i]` `cells`, each packed as count * `NIBBLE_VALUES` + nibble."""
        # Most contexts have only one observed nibble, so deduplicate identical single-nibble buckets.
        dedup_keys = np.where(
            sizes == 1, cells[lengths_to_offsets(sizes)[:-1]], -1 - np.arange(len(keys))
        )
        bucket_ids, unique_buckets = pd.factorize(dedup_keys)
        self._keys = pd.Index(keys)
        # Append an empty sentinel bucket for keys that are not found.
        self._buckets = np.append(bucket_ids, len(unique_buckets)).astype(np.int32)
        self._counts = counts = np.zeros(
            (len(unique_buckets) + 1, 2 * NIBBLE_VALUES), np.uint16
        )
        counts[np.repeat(bucket_ids, sizes), NIBBLE_VALUES + cells % NIBBLE_VALUES] = (
            cells // NIBBLE_VALUES
        )
        for node in range(NIBBLE_VALUES - 1, 0, -1):
            counts[:, node] = counts[:, 2 * node] + counts[:, 2 * node + 1]
        self._rest: ContextCounts | None = None

    def backed_by(self, fallback: "ContextCounts") -> "ContextCounts":
        """Return a view that looks up missing contexts in `fallback`."""
        view = copy.copy(self)
        view._rest = fallback
        return view

    def lacking(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct context keys of `windows` that are missing from this table."""
        windows, missing_keys = pd.unique(windows), []
        for batch in _batch_slices(len(windows)):
            keys = extract_nibbles_and_contexts(windows[batch])[1].ravel()
            missing_keys.append(keys[self._keys.get_indexer(keys) < 0])
        return pd.unique(np.concatenate(missing_keys))

    def paths(self, windows: np.ndarray) -> np.ndarray:
        """Return the counts along each root-to-leaf path, indexed by (order, nibble, node, window)."""
        nibbles, keys = extract_nibbles_and_contexts(windows)
        nodes = _NIBBLE_TREE_PATHS.take(nibbles, axis=1).transpose(1, 0, 2)
        key_idx = self._keys.get_indexer(keys.ravel()).reshape(keys.shape)
        path_counts = self._read(key_idx[:, :, None], nodes)
        if self._rest is not None:
            order, nibble, window = np.nonzero(key_idx < 0)
            key_idx = self._rest._keys.get_indexer(keys[order, nibble, window])
            path_counts[order, nibble, :, window] = self._rest._read(
                key_idx[:, None], nodes[nibble, :, window]
            )
        return path_counts

    def _read(self, found: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._counts.take(
            self._buckets.take(found) * np.intp(2 * NIBBLE_VALUES) + nodes
        )


class ContextMixer(NamedTuple):
    """Trained model: context `counts`, `weights` by gate and order, and each bin's cost in `bits`."""

    counts: ContextCounts
    weights: np.ndarray
    bits: np.ndarray


def extract_nibbles_and_contexts(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two nibbles of each window's byte and unique context keys by order and nibble."""
    byte = windows >> np.uint64(8 * CONTEXT_BYTES)
    nibbles = np.stack([byte >> np.uint64(4), byte & np.uint64(15)])
    history = windows << np.uint64(64 - 8 * CONTEXT_BYTES)
    orders = np.array(CONTEXT_ORDERS, np.uint64)[:, None, None]
    known_nibble = np.stack([np.zeros_like(byte), nibbles[0] + np.uint64(1)])
    contexts = history >> (np.uint64(64) - np.uint64(8) * orders)
    keys = contexts << np.uint64(8) | known_nibble << np.uint64(3) | orders
    return nibbles.view(np.int64), mix64(keys).view(np.int64)


def init_mixer_weights() -> np.ndarray:
    return np.full((NUM_GATES, len(CONTEXT_ORDERS)), 1 / len(CONTEXT_ORDERS))


def fit_mixer_weights(
    counts: ContextCounts,
    weights: np.ndarray,
    windows: np.ndarray,
    frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass of online Newton updates and return each gate's weights and precision matrix."""
    orders = range(len(CONTEXT_ORDERS))
    precision = np.tile(
        np.eye(len(CONTEXT_ORDERS)) * _PRIOR_PRECISION * frequencies.mean(),
        (NUM_GATES, 1, 1),
    )
    for batch in _batch_slices(len(windows)):
        log_odds, gates = _predict_log_odds(counts, windows[batch], leave_out=1)
        error = 0.5 - 0.5 * np.tanh(
            _apply_gate_weights(log_odds, gates, weights).sum(axis=0) / 2
        )
        gradient_terms, hessian_factors = log_odds * (
            error * frequencies[batch]
        ), log_odds * (1 - error)
        for i in orders:
            for j in orders[i:]:
                precision[:, i, j] += _sum_by(
                    gates, gradient_terms[i] * hessian_factors[j], NUM_GATES
                )
                precision[:, j, i] = precision[:, i, j]
        gradient = np.column_stack(
            [_sum_by(gates, gradient_terms[i], NUM_GATES) for i in orders]
        )
        weights = weights + np.linalg.solve(precision, gradient[..., None])[
            ..., 0
        ].clip(-0.2, 0.2)
    return weights, precision


def count_calibration_bins(
    counts: ContextCounts,
    weights: np.ndarray,
    windows: np.ndarray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Count the training bits whose mixed prediction falls in each calibration bin."""
    bin_counts = np.zeros(NUM_CALIBRATION_BINS)
    for batch in _batch_slices(len(windows)):
        log_odds, gates = _predict_log_odds(counts, windows[batch], leave_out=1)
        bins = _cells(
            _apply_gate_weights(log_odds, gates, weights).sum(axis=0) * _BINS_PER_LOGIT
        )
        bin_counts += _sum_by(
            bins, np.broadcast_to(frequencies[batch], bins.shape), NUM_CALIBRATION_BINS
        )
    return bin_counts


def calibrate_bit_costs(bin_counts: np.ndarray) -> np.ndarray:
    """Return each bin's cost in bits, from its observed frequency with the prediction as a prior."""
    correct, incorrect = bin_counts, bin_counts[::-1]
    probs = (correct + _CALIBRATION_PRIOR_BITS * _BIN_PROBABILITY) / (
        correct + incorrect + _CALIBRATION_PRIOR_BITS
    )
    return -np.log2(probs).astype(np.float32)


def compute_code_lengths(
    mixer: ContextMixer, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each text, given as a contiguous slice of `windows`.

    Each text starts from the corpus weights and adapts a scale factor per order online, so its cost
    is independent of the other texts. Count-based predictions are computed once per distinct window.
    """
    window_ids, unique_windows = pd.factorize(windows, size_hint=len(windows) // 8 + 1)
    # A trailing row of zeros pads short texts: it has zero gradient and costs exactly eight bits.
    inputs = np.zeros((len(unique_windows) + 1, len(CONTEXT_ORDERS) * 8), np.float32)
    for batch in _batch_slices(len(unique_windows)):
        log_odds, gates = _predict_log_odds(mixer.counts, unique_windows[batch])
        inputs[batch] = (
            _apply_gate_weights(log_odds, gates, mixer.weights)
            .reshape(len(CONTEXT_ORDERS) * 8, -1)
            .T
        )

    total_bits = np.zeros(len(starts))
    longest_first = np.argsort(-lengths)
    for offset in range(0, len(starts), _TEXTS_PER_BATCH):
        text_idx = longest_first[offset : offset + _TEXTS_PER_BATCH]
        total_bits[text_idx] = _score_text_batch(
            inputs, mixer.bits, window_ids, starts[text_idx], lengths[text_idx]
        )
    return total_bits


def _score_text_batch(
    inputs: np.ndarray,
    bit_costs: np.ndarray,
    window_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Score texts, sorted longest first, in lockstep, predicting each step before updating on it."""
    scales = np.ones((len(starts), 1, len(CONTEXT_ORDERS)), np.float32)
    total_bits = -8.0 * (-lengths % _STEP_BYTES)
    for offset in range(0, lengths[0], _STEP_BYTES):
        n_active = np.count_nonzero(lengths > offset)
        positions = np.arange(offset, offset + _STEP_BYTES)
        row_idx = window_ids.take(starts[:n_active, None] + positions, mode="clip")
        row_idx[positions >= lengths[:n_active, None]] = -1
        # Gather each window's inputs together, then transpose to order-major, eight floats at a time.
        by_window = inputs.take(row_idx, axis=0).view(_FLOAT32X8_DTYPE)
        step_inputs = np.ascontiguousarray(by_window.swapaxes(1, 2)).view(np.float32)
        bins = _cells((scales[:n_active] * _BINS_PER_LOGIT @ step_inputs)[:, 0])
        total_bits[:n_active] += bit_costs.take(bins).sum(axis=1)
        gradient = step_inputs @ _BIN_ERROR.take(bins)[..., None]
        scales[:n_active] += (_LEARNING_RATE * gradient.swapaxes(1, 2)).clip(-0.1, 0.1)
    return total_bits


def _predict_log_odds(
    counts: ContextCounts, windows: np.ndarray, leave_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return log odds indexed by (order, bit, window) and gates indexed by (bit, window).

    Training uses leave-one-out counts; otherwise a context seen only once would appear to be a
    perfect predictor.
    """
    path_counts = counts.paths(windows) - np.uint16(leave_out)
    total_counts = path_counts[:, :, :-1].reshape(len(CONTEXT_ORDERS), 8, -1)
    match_counts = path_counts[:, :, 1:].reshape(len(CONTEXT_ORDERS), 8, -1)
    confidence = _CONFIDENCE_LEVELS.take(
        total_counts[-1]
    ) * 4 + _CONFIDENCE_LEVELS.take(total_counts[-2])
    log_odds = _LOG_COUNT.take(match_counts) - _LOG_COUNT.take(
        total_counts - match_counts
    )
    return log_odds, confidence + np.arange(0, NUM_GATES, NUM_GATES // 8)[:, None]


def _apply_gate_weights(
    log_odds: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return log_odds * weights.T.astype(np.float32).take(gates, axis=1)


def _cells(scaled_log_odds: np.ndarray) -> np.ndarray:
    bin_offsets = (
        np.rint(scaled_log_odds).clip(-_CENTER_BIN, _CENTER_BIN).astype(np.int32)
    )
    return bin_offsets + np.intp(_CENTER_BIN)


def _sum_by(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(groups.ravel(), values.ravel(), size)


def _batch_slices(size: int) -> list[slice]:
    return [
        slice(start, min(start + _BATCH_WINDOWS, size))
        for start in range(0, size, _BATCH_WINDOWS)
    ]
