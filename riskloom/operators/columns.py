"""Growing trees where every task has some of the columns, of all rows.

A task finds the best splits that its own columns offer. Tasks then tell each other only those
splits and, for the chosen ones, which rows go left: one bit a row. Histograms never move.

Columns with few bins share one code per row, so that several are counted in one pass.
"""

from __future__ import annotations

import math
import sys
from base64 import b64decode, b64encode
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

from riskloom.operators.trees import GrowthSettings, Split, Tree, best_split, grow, histogram

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Combinations of bins that columns counted together may have: two columns of 65 bins fit.
PACK_CELLS = 4225
# Rows counted at a time, and the number from which counting columns together pays.
CHUNK_ROWS = 65_536
PACKED_ROWS = 6000


def dealt(widths: Sequence[int], n_groups: int) -> list[list[int]]:
    """Columns in groups that take about equally long to count."""
    groups: list[list[int]] = [[] for _ in range(n_groups)]
    load = [0.0] * n_groups
    for column in sorted(range(len(widths)), key=lambda c: -widths[c]):
        lightest = load.index(min(load))
        groups[lightest].append(column)
        load[lightest] += float(np.log2(widths[column]))
    return groups


def packed(widths: Sequence[int]) -> list[list[int]]:
    """Columns in packs of at most ``PACK_CELLS`` combinations of bins."""
    packs: list[list[int]] = []
    cells: list[int] = []
    for column in sorted(range(len(widths)), key=lambda c: -widths[c]):
        place = next((p for p, n in enumerate(cells) if n * widths[column] <= PACK_CELLS), len(packs))
        if place == len(packs):
            packs.append([])
            cells.append(1)
        packs[place].append(column)
        cells[place] *= widths[column]
    return packs


class Columns:
    """Binned columns, each an array over all rows; column ``c`` has ``widths[c]`` bins.

    Bins also lie row by row, for small nodes: their rows are far apart, so reading all bins of
    a row at once is faster than going through the rows for each column."""

    def __init__(self, bins: np.ndarray, widths: Sequence[int], width: int):
        self.bins, self.width = bins, width
        self.by_row = np.ascontiguousarray(bins.T)
        self.packs = []
        for columns in packed(widths):
            shape = [widths[c] for c in columns]
            codes = np.zeros(bins.shape[1], np.uint16)
            for column, n in zip(columns, shape):
                codes *= np.uint16(n)
                codes += bins[column]
            self.packs.append((columns, shape, codes))

    def histogram(self, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Sums of gradient, curvature and rows over some rows: 3 x columns x ``width`` bins."""
        if len(rows) < PACKED_ROWS:
            return histogram(self.by_row, rows, gradient, curvature, self.width)
        total = np.zeros((3, len(self.bins), self.width))
        sums = [np.zeros((3, math.prod(shape))) for _, shape, _ in self.packs]
        for first in range(0, len(rows), CHUNK_ROWS):
            some = rows[first : first + CHUNK_ROWS]
            # One complex number a row has all that is added: the gradient, and the curvature plus
            # ``mark``, over twice all curvatures together, which so tells how many rows there were.
            each = np.empty(len(some), np.complex128)
            each.real, each.imag = gradient.take(some), curvature.take(some)
            mark = 2.0 ** math.ceil(math.log2(2 * np.abs(each.imag).sum() + 1))
            each.imag += mark
            for (_, _, codes), joint in zip(self.packs, sums):
                added = np.zeros(joint.shape[1], np.complex128)
                np.add.at(added, codes.take(some).astype(np.intp), each)
                n = np.rint(added.imag / mark)
                joint += added.real, added.imag - n * mark, n
        for (columns, shape, _), joint in zip(self.packs, sums):
            for column, n in zip(reversed(columns), reversed(shape)):  # the last column's bins vary fastest
                joint = joint.reshape(3, -1, n)
                total[:, column, :n] = joint.sum(axis=1)
                joint = joint.sum(axis=2)
        return total


class GrowingTree:
    """A tree in the making, as seen by a task with some of the columns.

    ``features`` has the feature that each column stands for, or -1 if it may not be used.
    ``rows`` decide the splits; ``others`` are only led to their leaves.
    """

    def __init__(
        self, columns: Columns, features: np.ndarray, settings: GrowthSettings,
        rows: np.ndarray, others: np.ndarray, gradient: np.ndarray, curvature: np.ndarray,
    ):
        self.columns, self.features, self.settings = columns, features, settings
        self.gradient, self.curvature = gradient, curvature
        self.order = np.argsort(features, kind="stable")  # of equal splits the first feature's wins
        self.rows, self.others = {0: rows}, {0: others}
        self.histograms = {0: columns.histogram(rows, gradient, curvature)}
        self.growth = grow(settings)
        self.tree, self.nodes = next(self.growth)
        self.grown: Tree | None = None

    def _parents(self) -> list[int]:
        asked = set(self.nodes)
        return [n for n, feature in enumerate(self.tree.feature) if feature >= 0 and self.tree.left[n] in asked]

    def sides(self) -> dict[int, str]:
        """For each new split on a column of this task, a bit per row: whether it goes left."""
        own = {int(f): c for c, f in enumerate(self.features) if f >= 0}
        found = {}
        for node in self._parents():
            column = own.get(self.tree.feature[node])
            if column is not None:
                codes = self.columns.bins[column]
                code = np.concatenate([codes[self.rows[node]], codes[self.others[node]]])
                left = code <= self.tree.cut[node]
                if not self.tree.missing_left[node]:
                    left &= code > 0
                found[node] = b64encode(np.packbits(left)).decode()
        return found

    def divide(self, sides: dict[int, str]) -> None:
        """Lead the rows of all new splits on; of two siblings only the smaller is counted."""
        for node in self._parents():
            rows, others, whole = self.rows.pop(node), self.others.pop(node), self.histograms.pop(node)
            bits = np.frombuffer(b64decode(sides[node]), np.uint8)
            left = np.unpackbits(bits, count=len(rows) + len(others)).astype(bool)
            ends = self.tree.left[node], self.tree.right[node]
            for end, goes in zip(ends, (left, ~left)):
                self.rows[end], self.others[end] = rows.compress(goes[: len(rows)]), others.compress(goes[len(rows) :])
            small, large = sorted(ends, key=lambda n: len(self.rows[n]))
            if len(self.rows[large]) >= 2 * self.settings.min_rows:  # else neither can be split
                self.histograms[small] = self.columns.histogram(self.rows[small], self.gradient, self.curvature)
                self.histograms[large] = whole - self.histograms[small]
            else:
                self.histograms[small] = self.histograms[large] = np.zeros((3, 0, 0))

    def offers(self) -> list[list | None]:
        """The best split on this task's columns for each node that is asked for."""
        found: list[list | None] = []
        for node in self.nodes:
            sums, split = self.histograms[node], None
            if sums.size:
                split = best_split(sums[:, self.order], self.settings, self.features[self.order] >= 0)
            found.append(split and [
                split.gain, int(self.features[self.order[split.feature]]), split.cut, split.missing_left,
                [side.tolist() for side in split.sums],
            ])
        return found

    def choose(self, offers: Sequence[Sequence[list | None]]) -> None:
        """Go on with the best of what all tasks offer."""
        best = []
        for rivals in zip(*offers):
            known = [r for r in rivals if r]
            top = min(known, key=lambda r: (-r[0], r[3], r[1])) if known else None
            best.append(top and Split(*top[:4], tuple(np.array(side) for side in top[4])))
        try:
            self.tree, self.nodes = self.growth.send(best)
        except StopIteration as grown:
            self.grown = grown.value

    def leaves(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Leaves of the grown tree with their ``rows`` and ``others``; a leaf may come in parts,
        where a split was tried and then dropped."""
        kept, whole = self.grown, self.tree
        place = [0] * len(whole.feature)
        for node, feature in enumerate(whole.feature):  # children come after their parent
            if feature >= 0:
                at = place[node]
                inner = kept.feature[at] >= 0
                place[whole.left[node]] = kept.left[at] if inner else at
                place[whole.right[node]] = kept.right[at] if inner else at
        return [(place[node], rows, self.others[node]) for node, rows in self.rows.items()]
