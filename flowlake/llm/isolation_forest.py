"""Isolation forest anomaly detection: outliers take fewer random splits to isolate than inliers."""

from __future__ import annotations

import numpy as np

_ROWS_PER_BATCH = 256


def expected_depth(rows: int) -> float:
    """Return the average path length needed to isolate one row in a sample of size `rows`."""
    return 2 * (np.sum(1 / np.arange(1, rows + 1)) - 1) if rows > 1 else 0.0


class IsolationForest:
    """Trees fitted on subsamples of `rows`, stored as heaps: node i has children 2i and 2i + 1."""

    def __init__(
        self, rows: np.ndarray, n_trees: int, rows_per_tree: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        self._height = max(sample_size - 1, 0).bit_length()
        self._usual_depth = expected_depth(sample_size) or 1.0
        shape = (n_trees, 2 << self._height)
        self._feature = np.zeros(shape, np.int64)
        # Unsplit nodes keep an infinite threshold, which routes every row to the left child.
        self._split = np.full(shape, np.inf)
        self._depth = np.zeros(shape)
        for tree in range(n_trees):
            self._grow(tree, 1, rng.choice(rows, sample_size, replace=False), rng)

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self._height or not len(varying_features):
            self._depth[tree, node << (self._height - depth)] = depth + expected_depth(
                len(rows)
            )
            return
        feature = varying_features[rng.integers(len(varying_features))]
        values = rows[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._split[tree, node] = feature, threshold
        self._grow(tree, 2 * node, rows[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, rows[values > threshold], rng)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: 0.5 at the expected path length, higher if shorter."""
        batches = np.array_split(rows, len(rows) // _ROWS_PER_BATCH + 1)
        return 2 ** (
            -np.concatenate(list(map(self._mean_depth, batches))) / self._usual_depth
        )

    def _mean_depth(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's mean path length, vectorised over all rows and trees."""
        n_trees, tree_size = self._depth.shape
        tree_offsets = np.arange(n_trees) * tree_size
        row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
        nodes = np.ones((len(rows), n_trees), np.int64)
        for _ in range(self._height):
            indices = tree_offsets + nodes
            nodes = 2 * nodes + (
                rows.take(row_offsets + self._feature.take(indices))
                > self._split.take(indices)
            )
        return self._depth.take(tree_offsets + nodes).mean(axis=1)
