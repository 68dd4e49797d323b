"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math

import numpy as np

from tillbook.llm.trees import Trees, sum_leaf_values, make_constant_trees


def anomaly_scores(forest: Trees, points: np.ndarray) -> np.ndarray:
    """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for anomalies."""
    return 2.0 ** (-sum_leaf_values(forest, points) / len(forest.leaves))


def fit_isolation_forest(
    points: np.ndarray,
    scales: np.ndarray,
    n_trees: int,
    points_per_tree: int,
    seed: int,
) -> Trees:
    """Fit each tree on its own random subsample. With fewer than two points, all scores are 0.5.

    Each node picks a feature with probability proportional to its range at that node, in units of
    ``scales``, and splits at a uniformly random threshold. This stops near-constant features from
    diluting informative ones. Each leaf stores its path length divided by the average path length.
    """
    rng = np.random.default_rng(seed)
    sample_size = min(points_per_tree, len(points))
    max_depth = math.ceil(math.log2(max(sample_size, 2)))
    forest = make_constant_trees(n_trees, max_depth, 1.0)

    def build_subtree(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
        ranges = (
            np.ptp(samples, axis=0) / scales
            if depth < max_depth and len(samples) > 1
            else np.zeros(1)
        )
        if not ranges.any():
            leaf = (node << (max_depth - depth)) - (1 << max_depth)
            forest.leaves[tree, leaf] = (
                depth + _average_path_length(len(samples))
            ) / _average_path_length(sample_size)
            return
        feature = rng.choice(len(ranges), p=ranges / ranges.sum())
        threshold = rng.uniform(samples[:, feature].min(), samples[:, feature].max())
        forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
        build_subtree(
            tree, 2 * node, depth + 1, samples[samples[:, feature] <= threshold]
        )
        build_subtree(
            tree, 2 * node + 1, depth + 1, samples[samples[:, feature] > threshold]
        )

    for tree in range(n_trees if sample_size > 1 else 0):
        build_subtree(
            tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
        )
    return forest


def _average_path_length(n_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / n for n in range(2, n_points + 1))
