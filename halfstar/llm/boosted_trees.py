"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

N_BINS = 64
# The L2 term is added to a leaf's Hessian sum, which shrinks leaves with few rows. A split requires
# a Hessian sum of at least MIN_HESSIAN in each child.
L2_REGULARIZATION = 1.0
MIN_HESSIAN = 0.1


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees in level order, one tree per row of each array.

    From node ``i``, a sample moves to ``2 * i + 2`` if its feature exceeds the threshold, and to
    ``2 * i + 1`` otherwise. A node that doesn't split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1, vectorised over samples and trees."""
        n_trees, n_internal = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.base + self.leaves[tree_ids, node_ids - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    rate: float = 0.1,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss. With no samples, the model predicts 0.5."""
    n_internal = (1 << depth) - 1
    model = BoostedTrees(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        np.zeros((n_trees, n_internal), np.intp),
        np.full((n_trees, n_internal), np.inf),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not len(labels):
        return model
    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(labels), model.base)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = _sigmoid(margins)
        grad, hess = probs - labels, probs * (1 - probs)
        node_ids = np.zeros(len(labels), np.intp)
        for n_nodes in (1 << level for level in range(depth)):
            feature, split_bin = _find_best_splits(bins, node_ids, n_nodes, grad, hess)
            features[n_nodes - 1 : 2 * n_nodes - 1] = feature
            thresholds[n_nodes - 1 : 2 * n_nodes - 1] = edges[feature, split_bin]
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], np.arange(len(node_ids))] > split_bin[node_ids]
            )
        grad_sums, hess_sums = (
            np.bincount(node_ids, weights, len(leaves)) for weights in (grad, hess)
        )
        leaves[:] = -rate * grad_sums / (hess_sums + L2_REGULARIZATION)
        margins += leaves[node_ids]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper edges of quantile bins, each midway to the next value. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, N_BINS + 1) / N_BINS, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as (feature, last left bin)."""
    flat_bins = bins + node_ids * N_BINS

    def compute_child_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.stack(
            [np.bincount(col_bins, values, n_nodes * N_BINS) for col_bins in flat_bins]
        )
        left_sums = (
            histograms.reshape(-1, n_nodes, N_BINS).swapaxes(0, 1).cumsum(axis=2)
        )
        return left_sums, left_sums[:, :, -1:] - left_sums

    (left_grad, right_grad), (left_hess, right_hess) = compute_child_sums(
        grad
    ), compute_child_sums(hess)
    score = left_grad**2 / (left_hess + L2_REGULARIZATION) + right_grad**2 / (
        right_hess + L2_REGULARIZATION
    )
    gain = (
        (score - score[:, :, -1:]) * (np.minimum(left_hess, right_hess) >= MIN_HESSIAN)
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), N_BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, N_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
