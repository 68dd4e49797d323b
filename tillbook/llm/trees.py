"""Array-backed ensembles of fixed-depth binary decision trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """A tree ensemble with one tree per row, stored in heap order with the root at index 1.

    Node ``n`` routes samples above its threshold (``cuts``) to ``2n + 1`` and the rest to ``2n``.
    A node that doesn't split has an infinite threshold, so all samples go to ``2n``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray


def make_constant_trees(num_trees: int, depth: int, value: float) -> Trees:
    """Create trees that each predict ``value`` for every sample."""
    shape = (num_trees, 1 << depth)
    return Trees(
        np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, value)
    )


def sum_leaf_values(trees: Trees, samples: np.ndarray) -> np.ndarray:
    """Return the sum of each sample's leaf values across all trees."""
    num_leaves = trees.leaves.shape[1]
    row_indices = np.arange(len(samples))
    total = np.zeros(len(samples))
    for features, thresholds, leaves in zip(*trees):
        node = np.ones(len(samples), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (samples[row_indices, features[node]] > thresholds[node])
        total += leaves[node - num_leaves]
    return total
