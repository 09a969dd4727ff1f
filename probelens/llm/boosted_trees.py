"""Gradient-boosted regression trees for yes-or-no questions, on binned features."""

from __future__ import annotations

import numpy as np

BINS = 16


class BoostedTrees:
    """Trees of equal depth whose leaf values add up to the log odds."""

    def __init__(self, trees: int = 30, depth: int = 4, rate: float = 0.4):
        self.count, self.depth, self.rate = trees, depth, rate
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _bin(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right")
                         for edges, column in zip(self.edges, features.T, strict=True)], 1)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit each tree to the slope and curvature of the logistic loss."""
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c[c != c.min()] if (c != c.min()).any() else c, quantiles))
                      for c in features.T]
        binned = self._bin(features)
        width = features.shape[1]
        flat = binned + np.arange(width) * BINS
        odds = np.zeros(len(labels))
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = labels - chance, chance * (1 - chance) + 1e-6
            node = np.zeros(len(labels), np.int64)
            splits, limits = [], []
            for level in range(self.depth):
                nodes = 1 << level
                cell = (node[:, None] * width * BINS + flat).ravel()
                sums = [np.bincount(cell, np.repeat(w, width), nodes * width * BINS)
                        .reshape(nodes, width, BINS).cumsum(2) for w in (slope, curve)]
                (left_s, left_c), (all_s, all_c) = sums, (s[:, :, -1:] for s in sums)
                gain = left_s ** 2 / (left_c + 1) + (all_s - left_s) ** 2 / (all_c - left_c + 1)
                best = gain.reshape(nodes, -1).argmax(1)
                split, limit = best // BINS, best % BINS
                splits.append(split)
                limits.append(limit)
                node = node * 2 + (binned[np.arange(len(node)), split[node]] > limit[node])
            leaves = 1 << self.depth
            value = self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1)
            odds += value[node]
            self.trees.append((np.concatenate(splits), np.concatenate(limits), value))
        return self

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned = self._bin(features)
        odds, rows = np.zeros(len(features)), np.arange(len(features))
        for split, limit, value in self.trees:
            node = np.zeros(len(features), np.int64)
            for level in range(self.depth):
                at = node + (1 << level) - 1
                node = node * 2 + (binned[rows, split[at]] > limit[at])
            odds += value[node]
        return odds
