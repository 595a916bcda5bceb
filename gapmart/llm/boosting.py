"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 256
_L2_PENALTY = 1.0
_MIN_CHILD_HESSIAN = 0.05

# Fraction of features sampled per tree, so that predictions do not rely on a single feature.
_FEATURE_SUBSAMPLE_RATE = 0.4

# Rows are scored in batches to bound the size of the intermediate (rows x trees) arrays.
_BATCH_ROWS = 2048


class BoostedTrees(NamedTuple):
    """Complete binary trees of equal depth, one per array row; node i has children 2i+1 and 2i+2.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an
    infinite threshold, so all samples take the same number of steps and traversal is vectorized.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        batches = np.array_split(samples, len(samples) // _BATCH_ROWS + 1)
        return _sigmoid(np.concatenate([self._margins(batch) for batch in batches]))

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.prior + self.leaves[tree, node - n_internal_nodes].sum(axis=1)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 150,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no samples, always predict 0.5."""
    n_internal_nodes = 2**depth - 1
    model = BoostedTrees(
        np.zeros((n_trees, n_internal_nodes), np.int64),
        np.full((n_trees, n_internal_nodes), np.inf),
        np.zeros((n_trees, n_internal_nodes + 1)),
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
    )
    if not len(samples):
        return model

    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), model.prior)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(edges))[
            : int(np.ceil(_FEATURE_SUBSAMPLE_RATE * len(edges)))
        ]
        node = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            gains = np.hstack(
                [
                    _compute_split_gains(binned[f], node, n_nodes, residuals, hessians)
                    for f in sampled_features
                ]
            )
            best_idx, best_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
            feature = sampled_features[best_idx]
            threshold = np.where(
                gains.max(axis=1) > 0, edges[feature, best_bin], np.inf
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = threshold
            node = 2 * node + (
                samples[np.arange(len(samples)), feature[node]] > threshold[node]
            )
        leaf_residual, leaf_hessian = (
            np.bincount(node, values, n_internal_nodes + 1)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * leaf_residual / (leaf_hessian + _L2_PENALTY)
        )
        margins += model.leaves[tree, node]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between adjacent distinct values, padded with infinity."""
    values = np.unique(column).astype(np.float64)
    edges = (values[1:] + values[:-1]) / 2
    if len(edges) >= _NUM_BINS:
        # Pick half the edges by quantile and the rest at the widest gaps, where classes often separate.
        quantile_idx = np.linspace(0, len(edges) - 1, _NUM_BINS // 2).astype(int)
        edges = edges[
            np.union1d(quantile_idx, np.argsort(np.diff(values))[1 - _NUM_BINS // 2 :])
        ]
    return np.concatenate([edges, np.full(_NUM_BINS - len(edges), np.inf)])


def _compute_split_gains(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the gain of splitting each node after each bin of one feature."""
    histogram_idx = node * _NUM_BINS + bins
    left_residual, left_hessian = (
        np.bincount(histogram_idx, values, n_nodes * _NUM_BINS)
        .reshape(n_nodes, _NUM_BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    total_residual = left_residual[:, -1:]
    total_hessian = left_hessian[:, -1:]
    gains = (
        left_residual**2 / (left_hessian + _L2_PENALTY)
        + (total_residual - left_residual) ** 2
        / (total_hessian - left_hessian + _L2_PENALTY)
        - total_residual**2 / (total_hessian + _L2_PENALTY)
    )
    return np.where(
        np.minimum(left_hessian, total_hessian - left_hessian) >= _MIN_CHILD_HESSIAN,
        gains,
        0,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
