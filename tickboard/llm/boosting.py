"""Gradient-boosted trees for yes-or-no labels, with calibrated probabilities, for few distinct rows, which may count often."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, BINS = 3, 24


@dataclass(frozen=True)
class BoostedTrees:
    """Full trees of one depth: at node k go to 2k + 1, or to 2k + 2 where the feature exceeds its cut."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of every row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.2, least: float = 2.0, times: np.ndarray | None = None) -> BoostedTrees:
    """Grows each tree on the slope of the loss that is left; a split needs `least` weight on both sides.

    Each row counts as often as `times` says, or once.
    """
    times = np.ones(len(y)) if times is None else times
    share = ((y * times).sum() + 1) / (times.sum() + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[:-1])) for c in x.T] if len(x) else []
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1) if len(x) else None
    inner = 2**DEPTH - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves, total = np.zeros((trees, inner + 1)), np.full(len(x), base)
    for tree in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, weight = (y - p) * times, p * (1 - p) * times
        node = np.zeros(len(x), dtype=np.int64)
        for k in range(inner):
            at = np.flatnonzero(node == k)
            best = 1e-6
            for i, edge in enumerate(edges):
                g, h = (np.cumsum(np.bincount(bins[at, i], v[at], len(edge) + 1)) for v in (slope, weight))
                low, high = h[:-1], h[-1] - h[:-1]
                gain = g[:-1] ** 2 / (low + 1) + (g[-1] - g[:-1]) ** 2 / (high + 1) - g[-1] ** 2 / (h[-1] + 1)
                gain[(low < least * 0.1) | (high < least * 0.1)] = 0
                if gain.max(initial=0) > best:
                    best, features[tree, k], cuts[tree, k] = gain.max(), i, edge[gain.argmax()]
            node[at] = 2 * k + 1 + (x[at, features[tree, k]] > cuts[tree, k])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += leaves[tree][leaf]
    return BoostedTrees(features, cuts, leaves, base)


def least_margin(margins: np.ndarray, y: np.ndarray, precision: float, times: np.ndarray | None = None) -> float:
    """The margin from which on a row is right with at least that probability, by isotonic regression.

    One wrong row is counted below and one above all others, so few rows never look certain.
    `times` as for `fit_trees`.
    """
    order = np.argsort(margins, kind="stable")
    groups: list[list[float]] = []
    times = np.ones(len(y)) if times is None else times
    for margin, right, n in zip(margins[order].tolist(), y[order].tolist(), times[order].tolist()):
        groups.append([margin, right * n, n])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            _, right, n = groups.pop()
            groups[-1][1] += right
            groups[-1][2] += n
    return min((m for m, right, n in groups if right / (n + 1) >= precision), default=float("inf"))
