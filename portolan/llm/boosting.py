"""Gradient-boosted regression trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Full trees of one depth: for each tree and inner node a feature and a threshold, and a
    value for each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - (len(leaf) - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Newton boosting of the logistic loss; the best split of each node over all bin borders."""
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(b, column, "left") for b, column in zip(borders, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(y), base)
    inner = 2 ** depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, chance * (1 - chance) + 1e-6
        at = np.zeros(len(y), np.int64)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best = (1e-6, 0, np.inf)
            for f in range(x.shape[1]):
                if not len(here) or not len(borders[f]):
                    continue
                g = np.cumsum(np.bincount(binned[here, f], slope[here], BINS + 1))
                h = np.cumsum(np.bincount(binned[here, f], curve[here], BINS + 1))
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                k = int(gain[: len(borders[f])].argmax())
                if gain[k] > best[0]:
                    best = (gain[k], f, borders[f][k])
            model.feature[t, node], model.threshold[t, node] = best[1:]
            at[here] = 2 * node + 1 + (x[here, best[1]] > best[2])
        leaves = at - inner
        value = rate * np.bincount(leaves, slope, inner + 1) / (np.bincount(leaves, curve, inner + 1) + 1)
        model.leaf[t] = value
        odds += value[leaves]
    return model
