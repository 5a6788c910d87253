"""Small gradient-boosted trees on a numeric matrix, kept as flat node arrays.

Trees have a fixed depth, so the nodes of all trees form rectangular arrays and a whole
batch of rows descends one level of a tree in a few array operations. A feature can be
constrained: predictions then never fall (1) or never rise (-1) as it grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 48
RIDGE = 1.0
MIN_LEAF_ROWS = 20


@dataclass
class Trees:
    start: float
    feature: np.ndarray  # trees x inner nodes, breadth first
    threshold: np.ndarray  # rows with a larger value go right; infinite where nothing is split
    value: np.ndarray  # trees x leaves

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, directions: list[int], rounds: int = 60, depth: int = 3, rate: float = 0.2
) -> Trees:
    """Fit 0/1 labels ``y``. ``directions`` has 1, -1 or 0 for each column of ``x``.

    Without rows the trees predict even odds; with one class, that class.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    trees = Trees(
        float(np.log(share / (1 - share))),
        np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, leaves)),
    )
    if not len(y):
        return trees
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    margin = np.full(len(y), trees.start)
    for number in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        pull, weight = y - chance, chance * (1 - chance)
        parts = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = parts.pop(node)
            split = _best_split(binned[:, rows], pull[rows], weight[rows], edges, directions, low, high)
            right = np.zeros(len(rows), bool)
            bounds = (low, high), (low, high)
            if split:
                column, cut, direction, middle = split
                trees.feature[number, node] = column
                trees.threshold[number, node] = edges[column][cut]
                right = binned[column, rows] > cut
                if direction > 0:
                    bounds = (low, middle), (middle, high)
                elif direction < 0:
                    bounds = (middle, high), (low, middle)
            parts[2 * node + 1] = rows[~right], *bounds[0]
            parts[2 * node + 2] = rows[right], *bounds[1]
        for leaf, (rows, low, high) in parts.items():
            step = np.clip(pull[rows].sum() / (weight[rows].sum() + RIDGE), low, high)
            if np.isfinite(step):
                trees.value[number, leaf - inner] = rate * step
                margin[rows] += rate * step
    return trees


def _best_split(binned, pull, weight, edges, directions, low, high):
    """(column, bin, direction, value between both sides) of the most useful allowed split."""
    best, found = 1e-6, None
    for column, (bins, cuts, direction) in enumerate(zip(binned, edges, directions)):
        if not len(cuts):
            continue
        size = len(cuts) + 1
        g, h, n = (
            np.cumsum(np.bincount(bins, w, minlength=size))[:-1] for w in (pull, weight, np.ones(len(bins)))
        )
        g_all, h_all = pull.sum(), weight.sum()
        left, right = g / (h + RIDGE), (g_all - g) / (h_all - h + RIDGE)
        gain = g * left + (g_all - g) * right - g_all**2 / (h_all + RIDGE)
        allowed = (n >= MIN_LEAF_ROWS) & (len(bins) - n >= MIN_LEAF_ROWS)
        allowed &= direction * (np.clip(right, low, high) - np.clip(left, low, high)) >= 0
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            middle = (np.clip(left[cut], low, high) + np.clip(right[cut], low, high)) / 2
            best, found = gain[cut], (column, cut, direction, middle)
    return found
