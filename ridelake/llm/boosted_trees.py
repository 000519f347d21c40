"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Every tree is a full binary tree of fixed depth: node ``i`` has the children ``2i + 1`` and
``2i + 2``. A node that is not worth splitting sends every row to its left child. Scoring is a few
array look-ups per level for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): a row goes right if its value is larger
    value: np.ndarray  # (trees, leaves)
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4,
                      rate: float = 0.15, bins: int = 64, smallest: float = 5.0,
                      shrink: float = 1.0) -> BoostedTrees:
    """Fit on ``x`` (rows, features) and 0/1 ``y``. Splits follow gradient histograms over quantile
    bins. With no rows the probability is 0.5 everywhere; with one class, that class's."""
    inner, n_features = 2**depth - 1, x.shape[1]
    rate_good = (y.sum() + 0.5) / (len(y) + 1.0)
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log(rate_good / (1 - rate_good))))
    if not 0 < y.sum() < len(y):
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], 1)
    total = np.full(len(y), model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f in range(n_features):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, hessian, width * bins).reshape(width, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g**2 / (h + shrink) + rest_g**2 / (rest_h + shrink)
                        - g[:, -1:] ** 2 / (h[:, -1:] + shrink))
                gain[(h < smallest / 4) | (rest_h < smallest / 4)] = 0
                at = gain[:, :len(edges[f])].argmax(1) if len(edges[f]) else np.zeros(width, int)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best + 1e-9):
                    best[k] = top[k]
                    model.feature[tree, first + k] = f
                    model.threshold[tree, first + k] = edges[f][at[k]]
            rows = np.arange(len(y))
            node = 2 * node + 1 + (x[rows, model.feature[tree, node]] > model.threshold[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, hessian, inner + 1)
        model.value[tree] = rate * g / (h + shrink)
        total += model.value[tree][leaf]
    return model
