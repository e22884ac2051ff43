"""Gradient-boosted trees over binned features, stored as flat arrays.

Training takes a bounded table on one machine; scoring walks all rows through
all trees at once with numpy indexing, so it fits inside an Arrow batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth. Node n of a tree has children 2n+1 and 2n+2."""

    feature: np.ndarray  # [trees, inner nodes]
    threshold: np.ndarray  # [trees, inner nodes]; a row goes right if its value is above
    value: np.ndarray  # [trees, leaves]
    base: float  # log-odds before the first tree

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``; missing values count as 0."""
        x = np.nan_to_num(np.asarray(x, float), posinf=0.0, neginf=0.0)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, ridge: float = 1.0, least: int = 20) -> BoostedTrees:
    """Fit labels 0 and 1 by second-order boosting of the logistic loss.

    Each feature is cut at up to ``bins`` - 1 quantiles. A node is split only if
    both sides keep ``least`` rows; else all its rows go left. With one label
    only, or no rows, every score is the smoothed share of label 1.
    """
    x, y = np.nan_to_num(np.asarray(x, float)), np.asarray(y, float)
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if len(np.unique(y)) < 2:
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)]
    score, made = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.zeros(width)
            split = np.full(width, bins)
            for f, column in enumerate(binned):
                at = (node - first) * bins + column
                g, h, n = (np.bincount(at, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve, None))
                g_all, h_all, n_all = g[:, -1:], h[:, -1:], n[:, -1:]
                gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
                gain[(n < least) | (n_all - n < least)] = 0
                cut = gain.argmax(1)
                better = gain[np.arange(width), cut] > best + 1e-9
                best = np.where(better, gain[np.arange(width), cut], best)
                split = np.where(better, cut, split)
                feature[first:first + width][better] = f
            for n in np.flatnonzero(split < bins):
                threshold[first + n] = edges[feature[first + n]][split[n]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        score = score + value[leaf]
        made.append((feature, threshold, value))
    return BoostedTrees(*(np.array(part) for part in zip(*made)), base)
