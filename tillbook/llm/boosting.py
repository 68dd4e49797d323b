"""Histogram-based gradient-boosted trees for binary classification, fitted with Newton steps."""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import sigmoid
from tillbook.llm.trees import Trees, make_constant_trees

NUM_BINS = 64
L2_REGULARIZATION = 1.0
MIN_GAIN = 1.0


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, count: int, height: int, rate: float
) -> Trees:
    """Fit trees whose leaf values sum to the label's log-odds. The first tree holds the prior."""
    trees = make_constant_trees(count + 1, height, 0.0)
    trees.leaves[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if not len(samples):
        return trees
    bin_edges = np.quantile(
        samples, np.arange(1, NUM_BINS) / NUM_BINS, axis=0, method="lower"
    ).T
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])

    rows = np.arange(len(samples))
    margins = np.full(len(samples), trees.leaves[0, 0])
    for features, thresholds, leaves in zip(*[field[1:] for field in trees]):
        probabilities = sigmoid(margins)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        node = np.zeros(len(samples), np.int64)
        for num_nodes in 1 << np.arange(height):
            histogram_indices = node * NUM_BINS + binned
            gains = np.hstack(
                [
                    _split_gains(indices, num_nodes, *derivatives)
                    for indices in histogram_indices
                ]
            )
            best_feature, best_bin = np.divmod(gains.argmax(axis=1), NUM_BINS - 1)
            should_split = gains.max(axis=1) > MIN_GAIN
            features[num_nodes : 2 * num_nodes] = best_feature
            thresholds[num_nodes : 2 * num_nodes] = np.where(
                should_split, bin_edges[best_feature, best_bin], np.inf
            )
            node = 2 * node + (
                should_split[node] & (binned[best_feature[node], rows] > best_bin[node])
            )
        neg_gradient, hessian = (
            np.bincount(node, derivative, len(leaves)) for derivative in derivatives
        )
        leaves[:] = rate * neg_gradient / (hessian + L2_REGULARIZATION)
        margins += leaves[node]
    return trees


def _split_gains(
    histogram_indices: np.ndarray, num_nodes: int, *derivatives: np.ndarray
) -> np.ndarray:
    """Compute one feature's split gain (loss reduction) for each node and bin edge."""
    neg_gradient, hessian = (
        np.bincount(histogram_indices, derivative, num_nodes * NUM_BINS)
        .reshape(num_nodes, NUM_BINS)
        .cumsum(axis=1)
        for derivative in derivatives
    )
    left_score = neg_gradient**2 / (hessian + L2_REGULARIZATION)
    right_score = (neg_gradient[:, -1:] - neg_gradient) ** 2 / (
        hessian[:, -1:] - hessian + L2_REGULARIZATION
    )
    return (left_score + right_score - left_score[:, -1:])[:, :-1]
