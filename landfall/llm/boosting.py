"""Gradient-boosted decision trees for two classes, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH = 4


@dataclass
class BoostedTrees:
    """Complete trees of ``DEPTH`` splits; a row goes right where its feature exceeds the threshold."""

    bias: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    thresholds: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of the positive class for each row."""
        total = np.full(len(rows), self.bias)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 40, rate: float = 0.3, bins: int = 24, least: float = 2.0) -> BoostedTrees:
    """Fit trees to the logistic loss; each split has the best gain over binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    odds = np.full(len(rows), model.bias)
    inner = (1 << DEPTH) - 1
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            for f, edge in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < least) | (h[:, -1:] - h < least)] = 0
                gain = gain[:, : len(edge)]
                if not gain.size:
                    continue
                top = gain.argmax(axis=1)
                value = gain[np.arange(width), top]
                better = np.flatnonzero(value > best)
                best[better] = value[better]
                feature[first + better], threshold[first + better] = f, edge[top[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        odds += leaves[leaf]
        model.features.append(feature)
        model.thresholds.append(threshold)
        model.leaves.append(leaves)
    return model
