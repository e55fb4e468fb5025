"""Gradient-boosted decision trees over a bounded table of numbers.

Trees are complete binary trees in arrays: node ``i`` has children ``2i + 1`` and
``2i + 2``; a node that does not split has feature -1. Scoring moves all rows through all
trees one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 64


@dataclass(frozen=True)
class Trees:
    """Node arrays of shape (trees, nodes) and the score before the first tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds per row of ``rows`` (n, features)."""
        n, n_trees = len(rows), len(self.feature)
        node = np.zeros((n, n_trees), np.int64)
        tree = np.arange(n_trees)
        at = np.arange(n)[:, None]
        for _ in range(int(np.log2(self.feature.shape[1] + 1)) - 1):
            feature = self.feature[tree, node]
            right = rows[at, feature] > self.threshold[tree, node]
            node = np.where(feature < 0, node, 2 * node + 1 + right)
        return self.base + self.value[tree, node].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(rows))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray | None = None,
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    min_rows: int = 20,
    penalty: float = 1.0,
    row_share: float = 1.0,
    seed: int = 0,
) -> Trees:
    """Fit trees to 0/1 ``labels`` by the logistic loss.

    ``monotone`` holds +1, -1 or 0 per feature: the score may only rise, only fall or do
    either as the feature grows. ``row_share`` is the part of the rows each tree sees.
    """
    random = np.random.default_rng(seed)
    n, n_features = rows.shape
    monotone = np.zeros(n_features, int) if monotone is None else monotone
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, MAX_BINS)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(n_features)], axis=1)
    cells = binned + np.arange(n_features) * MAX_BINS
    rate_of_ones = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    n_nodes = 2 ** (depth + 1) - 1
    feature = np.full((n_trees, n_nodes), -1)
    threshold, value = np.zeros((n_trees, n_nodes)), np.zeros((n_trees, n_nodes))
    margin = np.full(n, base)

    def leaf(gradient, weight, low, high):
        return np.clip(gradient / (weight + penalty), low, high)

    for tree in range(n_trees):
        p = sigmoid(margin)
        gradient, weight = labels - p, p * (1 - p)
        seen = np.flatnonzero(random.random(n) < row_share)
        todo = [(0, seen, -np.inf, np.inf)]
        while todo:
            node, inside, low, high = todo.pop()
            g, w = gradient[inside].sum(), weight[inside].sum()
            value[tree, node] = rate * leaf(g, w, low, high)
            if 2 * node + 2 >= n_nodes or len(inside) < 2 * min_rows:
                continue
            flat = cells[inside].ravel()

            def left_sums(values, flat=flat):
                sums = np.bincount(flat, np.repeat(values, n_features), n_features * MAX_BINS)
                return np.cumsum(sums.reshape(n_features, MAX_BINS), axis=1)

            g_left, w_left, n_left = left_sums(gradient[inside]), left_sums(weight[inside]), left_sums(np.ones(len(inside)))
            left, right = leaf(g_left, w_left, low, high), leaf(g - g_left, w - w_left, low, high)
            gain = g_left**2 / (w_left + penalty) + (g - g_left) ** 2 / (w - w_left + penalty) - g**2 / (w + penalty)
            allowed = (n_left >= min_rows) & (len(inside) - n_left >= min_rows) & (monotone[:, None] * (right - left) >= 0)
            gain = np.where(allowed, gain, 0)
            f, cut = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, cut] <= 1e-6:
                continue
            feature[tree, node], threshold[tree, node] = f, cuts[f][cut]
            # Later splits below must not cross the middle, or the order of the two sides could turn.
            middle = (left[f, cut] + right[f, cut]) / 2
            lower, upper = (low, middle), (middle, high)
            sides = {1: (lower, upper), -1: (upper, lower)}.get(int(monotone[f]), ((low, high), (low, high)))
            goes_left = binned[inside, f] <= cut
            todo.append((2 * node + 1, inside[goes_left], *sides[0]))
            todo.append((2 * node + 2, inside[~goes_left], *sides[1]))
        margin += Trees(feature[tree : tree + 1], threshold[tree : tree + 1], value[tree : tree + 1], 0.0).margin(rows)
    return Trees(feature, threshold, value, base)
