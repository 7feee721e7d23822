"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2 = 3.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    At node i, values above the threshold go to child 2i + 1 and all others go to child 2i.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        values = examples.ravel()
        row_offsets = np.arange(len(examples)) * examples.shape[1]
        scores = np.zeros(len(examples))
        n_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(examples), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    values.take(row_offsets + features.take(node))
                    > thresholds.take(node)
                )
            scores += leaves.take(node - n_leaves)
        return scores


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.35,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. Nodes with insufficient gain route all examples left."""
    bin_edges = np.array([_compute_bin_edges(column) for column in examples.T])
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, examples.T)
        ],
        np.uint8,
    )
    shape = (n_trees, 1 << depth)
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, examples.dtype), np.zeros(shape)
    )
    log_odds = np.zeros(len(labels))
    rows = np.arange(len(labels))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian, node = (
            probability - labels,
            probability * (1 - probability),
            np.zeros(len(labels), np.intp),
        )
        for n_nodes in (1 << level for level in range(depth)):
            feature, split_bin = _find_best_splits(
                bins, node, n_nodes, gradient, hessian
            )
            features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, values, len(leaves)) for values in (gradient, hessian)
        )
        leaves[:] = -learning_rate * gradient_sum / (hessian_sum + _L2)
        log_odds += leaves[node]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges in ascending order, padded with infinity."""
    values = np.unique(column)
    if len(values) >= _BINS:
        values = np.unique(
            np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
        )
    return np.pad(values, (0, _BINS - len(values)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in the level."""
    node_offset = node * _BINS
    histograms = [
        [
            np.bincount(flat_index, values, n_nodes * _BINS)
            for values in (gradient, hessian)
        ]
        for flat_index in (node_offset + feature_bins for feature_bins in bins)
    ]
    cum_grad, cum_hess = (
        np.array(histograms)
        .reshape(len(bins), 2, n_nodes, _BINS)
        .cumsum(axis=3)
        .transpose(1, 2, 0, 3)
    )
    left_score = cum_grad**2 / (cum_hess + _L2)
    right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2
    )
    gain = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > _MIN_GAIN, split_bin, _BINS - 1)
