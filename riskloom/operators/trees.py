"""Binary regression trees grown leaf by leaf from histograms of binned features.

A row is one byte per feature: 0 for a missing value, else the number of its bin. A node is
described by three sums per bin (gradient, curvature, rows), so it doesn't matter where they
were added up. The leaf whose split gains most is split next, until ``leaves`` is reached.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Generator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

# Functions sent to executors take this module along, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_GAIN = 1e-9
# Rows, and about as many values, whose bins are counted at a time.
CHUNK_ROWS = 8192
CHUNK_VALUES = 65_536


@dataclass(frozen=True)
class GrowthSettings:
    leaves: int = 64
    min_rows: int = 50
    ridge: float = 1.0
    step_size: float = 0.1


@dataclass(frozen=True)
class Split:
    """The best split of a node and the sums (gradient, curvature, rows) of both sides."""

    gain: float
    feature: int
    cut: int
    missing_left: bool
    sums: tuple[np.ndarray, np.ndarray]


@dataclass
class Tree:
    """Nodes by position, the root first. ``feature`` is -1 in a leaf; bins up to ``cut`` go
    left. Inner nodes have a value too: the one they would have as leaves."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    missing_left: list[bool] = field(default_factory=lambda: [False])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    rows: list[float] = field(default_factory=lambda: [0.0])

    def add(self, value: float, rows: float) -> int:
        for column, start in zip(self.columns(), (-1, 0, False, 0, 0, value, rows)):
            column.append(start)
        return len(self.feature) - 1

    def columns(self) -> list[list]:
        return [self.feature, self.cut, self.missing_left, self.left, self.right, self.value, self.rows]

    def recount(self, leaf_rows: np.ndarray) -> None:
        """Set ``rows`` from the number of rows per leaf; inner nodes have those below them."""
        self.rows = [float(n) for n in leaf_rows]
        for node in reversed(range(len(self.feature))):  # children come after their parent
            if self.feature[node] >= 0:
                self.rows[node] = self.rows[self.left[node]] + self.rows[self.right[node]]

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches."""
        feature, cut, missing_left, left, right = map(np.array, self.columns()[:5])
        node = np.zeros(len(bins), np.int64)
        open_rows = np.arange(len(bins)) if feature[0] >= 0 else np.zeros(0, np.int64)
        while len(open_rows):
            at = node[open_rows]
            code = bins[open_rows, feature[at]]
            goes_left = np.where(code == 0, missing_left[at], code <= cut[at])
            at = np.where(goes_left, left[at], right[at])
            node[open_rows] = at
            open_rows = open_rows[feature[at] >= 0]
        return node


def histogram(
    bins: np.ndarray, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, width: int
) -> np.ndarray:
    """Sums of gradient, curvature and rows over some rows: 3 x features x ``width`` bins."""
    n_features = bins.shape[1]
    total = np.zeros((3, n_features * width))
    for first in range(0, len(rows), CHUNK_ROWS):
        some = rows[first : first + CHUNK_ROWS]
        codes = np.ascontiguousarray(bins[some].T)
        step = min(n_features, max(1, CHUNK_VALUES // len(some)))  # features at a time
        start = np.arange(step)[:, None] * width
        weights = np.tile(gradient[some], step), np.tile(curvature[some], step), None
        for feature in range(0, n_features, step):
            part = codes[feature : feature + step]
            places = (part + start[: len(part)]).ravel()
            cells = slice(feature * width, (feature + len(part)) * width)
            for sums, each in zip(total, weights):
                sums[cells] += np.bincount(places, None if each is None else each[: len(places)], len(part) * width)
    return total.reshape(3, n_features, width)


def best_split(sums: np.ndarray, settings: GrowthSettings, allowed: np.ndarray) -> Split | None:
    """The split of a histogram with the largest gain among ``allowed`` features, missing
    values tried on both sides; of equal ones the first. None if no split is worth it."""
    total = sums[:, 0].sum(axis=1)
    before = np.cumsum(sums[:, :, 1:], axis=2)
    missing = sums[:, :, :1]
    best = None
    for with_missing in (False, True) if missing[2].any() else (False,):
        left = before + missing if with_missing else before
        enough = (left[2] > settings.min_rows - 0.5) & (left[2] < total[2] - settings.min_rows + 0.5) & allowed[:, None]
        if not enough.any():
            continue
        slope, curvature = total[0] - left[0], total[1] - left[1]
        with np.errstate(divide="ignore", invalid="ignore"):  # only where there are not enough rows
            gain = left[0] ** 2 / (left[1] + settings.ridge) + slope**2 / (curvature + settings.ridge)
            gain -= total[0] ** 2 / (total[1] + settings.ridge)
        feature, cut = np.unravel_index(np.where(enough, gain, -np.inf).argmax(), gain.shape)
        if gain[feature, cut] > (best.gain if best else MIN_GAIN):
            sides = left[:, feature, cut].copy(), total - left[:, feature, cut]
            best = Split(float(gain[feature, cut]), int(feature), int(cut) + 1, with_missing, sides)
    return best


def grow(settings: GrowthSettings) -> Generator[tuple[Tree, list[int]], list[Split | None], Tree]:
    """Grow a tree; a root that no split is worth has the value 0.

    Yields the tree so far with new nodes of it, siblings side by side, and is sent their best
    splits. Many nodes are asked for at once: all children of the splits chosen so far. The
    choice is then made afresh, until every split in it was made knowing all gains it
    competes with.
    """

    def value(sums: np.ndarray) -> float:
        return float(-settings.step_size * sums[0] / (max(sums[1], 0.0) + settings.ridge))

    tree = Tree()
    known: dict[int, Split | None] = {0: (yield tree, [0])[0]}
    if known[0]:
        root = sum(known[0].sums)
        tree.value[0], tree.rows[0] = value(root), float(root[2])
    children: dict[int, tuple[int, int]] = {}
    while True:
        chosen, new = [], []
        waiting = [(-known[0].gain, 0)] if known[0] else []
        while waiting and len(chosen) < settings.leaves - 1:
            _, node = heapq.heappop(waiting)
            chosen.append(node)
            if node not in children:
                split = known[node]
                children[node] = tuple(tree.add(value(sums), float(sums[2])) for sums in split.sums)
                tree.feature[node], tree.cut[node], tree.missing_left[node] = split.feature, split.cut, split.missing_left
                tree.left[node], tree.right[node] = children[node]
                new.extend(children[node])
            for child in children[node]:
                if known.get(child):
                    heapq.heappush(waiting, (-known[child].gain, child))
        if not new:
            return _pruned(tree, set(chosen))
        known.update(zip(new, (yield tree, new)))


def _pruned(tree: Tree, inner: set[int]) -> Tree:
    """The part of a tree whose inner nodes are ``inner``."""
    kept = Tree()
    old = [0]
    kept.value[0], kept.rows[0] = tree.value[0], tree.rows[0]
    for place, node in enumerate(old):  # grows while children are added
        if node in inner:
            kept.feature[place], kept.cut[place] = tree.feature[node], tree.cut[node]
            kept.missing_left[place] = tree.missing_left[node]
            sides = tree.left[node], tree.right[node]
            kept.left[place], kept.right[place] = (kept.add(tree.value[n], tree.rows[n]) for n in sides)
            old.extend(sides)
    return kept


class RowsAtHand:
    """Finds splits where all rows are in memory: only the smaller of two siblings is counted,
    the other is what remains of their parent."""

    def __init__(
        self, settings: GrowthSettings, allowed: np.ndarray, width: int,
        bins: np.ndarray, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray,
    ):
        self.settings, self.allowed, self.width = settings, allowed, width
        self.bins, self.gradient, self.curvature = bins, gradient, curvature
        self.rows = {0: rows}
        self.histograms = {0: self._counted(rows)}

    def _counted(self, rows: np.ndarray) -> np.ndarray:
        return histogram(self.bins, rows, self.gradient, self.curvature, self.width)

    def __call__(self, tree: Tree, nodes: list[int]) -> list[Split | None]:
        parents = {tree.left[n]: n for n, feature in enumerate(tree.feature) if feature >= 0}
        for node in nodes:
            if node in parents:
                self._divide(tree, parents[node])
        return [
            best_split(self.histograms[n], self.settings, self.allowed) if n in self.histograms else None
            for n in nodes
        ]

    def grow(self) -> Tree:
        growth = grow(self.settings)
        request = next(growth)
        while True:
            try:
                request = growth.send(self(*request))
            except StopIteration as grown:
                return grown.value

    def _divide(self, tree: Tree, parent: int) -> None:
        rows, whole = self.rows.pop(parent), self.histograms.pop(parent)
        code = self.bins[rows, tree.feature[parent]]
        goes_left = np.where(code == 0, tree.missing_left[parent], code <= tree.cut[parent])
        sides = {tree.left[parent]: rows[goes_left], tree.right[parent]: rows[~goes_left]}
        small, large = sorted(sides, key=lambda n: len(sides[n]))
        self.rows.update(sides)
        if len(sides[large]) < 2 * self.settings.min_rows:
            return  # neither side can be split
        self.histograms[small] = self._counted(sides[small])
        self.histograms[large] = whole - self.histograms[small]
