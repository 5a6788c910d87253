"""Boosted trees for default scoring.

Feature values are binned once, into bytes. All models of a cross-validation are fitted
together, each on the rows outside its own part. Up to ``task_rows`` rows, a model is grown
in one task. Up to ``column_rows``, the columns are dealt out to tasks that run side by side and
grow all models in one job. Beyond that every level of the trees of all models is one Spark job
that adds up their histograms. All ways grow the same trees.

Each round adds a tree, and the AUC on the model's own part decides how many are kept: a fit
ends when ``patience`` rounds bring no better one.
"""

from __future__ import annotations

import hashlib
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import quoted
from riskloom.operators.columns import Columns, GrowingTree, dealt
from riskloom.operators.exchange import Exchange, shared_storage
from riskloom.operators.trees import GrowthSettings, RowsAtHand, Split, Tree, best_split, grow, histogram
from riskloom.session import ensure_checkpoint_dir, scratch_path, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Groups of features whose histograms are added up apart, so that no task gets whole ones.
SLICES = 16
# Where rows are spread out, those that decide when to stop are ranked by this many cells of
# probability, and their log odds are written down every few rounds.
AUC_CELLS = 20_000
STORED_ROUNDS = 10


@dataclass(frozen=True)
class BoostSettings:
    """Learner settings.

    A smaller ``step_size`` needs more rounds for the same progress, so ``patience`` times
    ``step_size`` should stay near 6. ``ridge`` holds back leaves with few rows. Bin edges are quantiles of at most ``edge_rows`` rows.
    """

    step_size: float = 0.1
    patience: int = 60
    max_trees: int = 5000
    leaves: int = 64
    min_rows_per_leaf: int = 50
    ridge: float = 10.0
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    max_bins: int = 64
    edge_rows: int = 100_000
    task_rows: int = 500_000
    column_rows: int = 5_000_000
    seed: int = 42

    @property
    def width(self) -> int:
        """Bins of a feature, missing values included."""
        return self.max_bins + 1

    @property
    def growth(self) -> GrowthSettings:
        return GrowthSettings(self.leaves, self.min_rows_per_leaf, self.ridge, self.step_size)


@dataclass
class Booster:
    """The trees of one model, of which scores use the first ``n_trees``; ``start`` is the log
    odds before any tree."""

    start: float
    trees: list[Tree] = field(default_factory=list)
    round_aucs: list[float | None] = field(default_factory=list)
    correction: float = 0.0  # undoes the weight of defaults in training

    @property
    def n_trees(self) -> int:
        return best_round(self.round_aucs)

    def unfinished(self, settings: BoostSettings) -> bool:
        rounds = len(self.round_aucs)
        if rounds >= settings.max_trees:
            logging.getLogger(__name__).warning("stopped at %d trees, before patience was used up", rounds)
            return False
        return not rounds or rounds - self.n_trees < settings.patience

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Log odds of default per row."""
        total = np.full(len(bins), self.start + self.correction)
        for tree in self.trees[: self.n_trees]:
            total += np.array(tree.value)[tree.nodes_of(bins)]
        return total


def best_round(aucs: Sequence[float | None]) -> int:
    """Number of trees to keep: up to the first of the best rounds, one if none has an AUC."""
    known = [a for a in aucs if a is not None]
    return aucs.index(max(known)) + 1 if known else 1


@dataclass
class ModelSet:
    """Models with all that scoring needs: feature names and their bin edges."""

    features: list[str]
    edges: list[list[float]]
    boosters: list[Booster]

    @classmethod
    def from_fields(cls, whole: dict) -> ModelSet:
        """The inverse of ``dataclasses.asdict``."""
        return cls(whole["features"], whole["edges"], [booster_from(b) for b in whole["boosters"]])

    def used_features(self) -> list[int]:
        """Positions of the features that some tree splits on."""
        return sorted({f for b in self.boosters for t in b.trees[: b.n_trees] for f in t.feature if f >= 0})


def booster_from(fields: dict) -> Booster:
    return Booster(**{**fields, "trees": [Tree(**tree) for tree in fields["trees"]]})


def binned(columns: Sequence[pa.Array], edges: Sequence[Sequence[float]]) -> np.ndarray:
    """One byte per row and feature; missing values and NaN are 0."""
    bins = np.zeros((len(columns[0]) if columns else 0, len(columns)), np.uint8)
    for place, (column, cuts) in enumerate(zip(columns, edges)):
        values = column.to_numpy(zero_copy_only=False).astype(np.float64)
        bins[:, place] = np.where(np.isnan(values), 0, np.searchsorted(cuts, values, "left") + 1)
    return bins


def bin_edges(matrix: DataFrame, features: Sequence[str], settings: BoostSettings, key: str) -> list[list[float]]:
    """Upper edges of the bins of each feature: every value but the last where there are few,
    else quantiles. Taken in one task from at most ``edge_rows`` rows, chosen by a hash."""
    most = settings.max_bins
    sample = matrix.orderBy(F.xxhash64(key)).limit(settings.edge_rows).select(*map(quoted, features)).coalesce(1)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        found = []
        for column in rows.columns:
            values = column.to_numpy().astype(np.float64)
            values = np.sort(values[~np.isnan(values)])
            distinct = np.unique(values)
            if len(distinct) > most:
                distinct = np.unique(values[np.arange(1, most + 1) * len(values) // most - 1])
            found.append(distinct[:-1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64()))], ["edges"])

    found = [row["edges"] for row in sample.mapInArrow(edges, "edges array<double>").collect()]
    return found or [[] for _ in features]


BLOCKS = "block long, ids binary, labels binary, parts binary, bins binary"


def row_blocks(matrix: DataFrame, features: Sequence[str], edges: list[list[float]], key: str, label: str, part: str) -> DataFrame:
    """Labelled rows as blocks of binned values, each one row of the result."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, parts = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:3])
            values = ids, labels.astype(np.uint8), parts.astype(np.uint8), binned(batch.columns[3:], edges)
            arrays = [pa.array([int(ids[0])]), *(pa.array([v.tobytes()]) for v in values)]
            yield pa.RecordBatch.from_arrays(arrays, ["block", "ids", "labels", "parts", "bins"])

    rows = matrix.select(F.col(key).cast("long"), label, part, *map(quoted, features))
    return rows.mapInArrow(pack, BLOCKS)


@dataclass
class Rows:
    """Binned rows in memory."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, n_features: int) -> Rows:
        kinds = np.int64, np.uint8, np.uint8, np.uint8
        columns = [b"".join(table.column(name).to_pylist()) for name in ("ids", "labels", "parts", "bins")]
        ids, labels, parts, bins = (np.frombuffer(c, kind) for c, kind in zip(columns, kinds))
        order = np.argsort(ids, kind="stable")  # sums don't depend on how rows arrived
        return cls(ids[order], labels[order], parts[order], bins.reshape(len(ids), n_features)[order])

    def slopes(self, margins: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the log loss, defaults counting ``weight`` times."""
        chance = 1 / (1 + np.exp(-margins))
        if weight == 1:
            return chance - self.labels, chance * (1 - chance)
        weights = np.where(self.labels == 1, weight, 1.0)
        return weights * (chance - self.labels), weights * chance * (1 - chance)

    def sample(self, settings: BoostSettings, number: int, held_out: int) -> np.ndarray:
        """Training rows of a round, drawn by a hash of their ids."""
        mixed = (self.ids.astype(np.uint64) + np.uint64(settings.seed * 1_000_003 + number)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        drawn = (mixed >> np.uint64(11)) / float(1 << 53) < settings.row_sampling
        return np.flatnonzero(drawn & (self.parts != held_out))


def allowed_features(settings: BoostSettings, number: int, n_features: int) -> np.ndarray:
    """Features that the trees of a round may use."""
    return np.random.default_rng([settings.seed, number]).random(n_features) < settings.feature_sampling


def pair_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Share of pairs of a default and a repayment in the right order; ties count one half."""
    good, bad = np.sort(scores[labels == 0]), scores[labels == 1]
    if not len(good) or not len(bad):
        return None
    wins = np.searchsorted(good, bad, "left") + np.searchsorted(good, bad, "right")
    return float(wins.sum() / (2 * len(good) * len(bad)))


def new_booster(n_default: int, n: int, weight: float) -> Booster:
    odds = (weight * n_default + 0.5) / (n - n_default + 0.5)
    return Booster(float(np.log(odds)), correction=-float(np.log(weight)))


def first_of_equal(bins: np.ndarray) -> np.ndarray:
    """For each feature the first one that has the same bin in every row."""
    first: dict[bytes, int] = {}
    hashes = (hashlib.sha256(np.ascontiguousarray(column)).digest() for column in bins.T)
    return np.array([first.setdefault(seen, number) for number, seen in enumerate(hashes)], np.int64)


def fit_in_task(rows: Rows, held_out: int, settings: BoostSettings, weight: float) -> Booster:
    """One model on the rows outside part ``held_out``, which decides when to stop."""
    inside, own = rows.parts != held_out, rows.parts == held_out
    booster = new_booster(int(rows.labels[inside].sum()), int(inside.sum()), weight)
    margins = np.full(len(rows.ids), booster.start)
    equal = first_of_equal(rows.bins)
    while booster.unfinished(settings):
        number = len(booster.trees)
        chosen = np.flatnonzero(allowed_features(settings, number, rows.bins.shape[1]))
        # Of equal features the first allowed one wins every split, so the others aren't counted.
        chosen = chosen[np.sort(np.unique(equal[chosen], return_index=True)[1])]
        sample = rows.sample(settings, number, held_out)
        slopes = rows.slopes(margins, weight)
        bins = np.take(rows.bins, chosen, axis=1)
        tree = RowsAtHand(settings.growth, np.ones(len(chosen), bool), settings.width, bins, sample, *slopes).grow()
        tree.feature = [int(chosen[f]) if f >= 0 else -1 for f in tree.feature]
        nodes = tree.nodes_of(rows.bins)
        tree.recount(np.bincount(nodes[inside], minlength=len(tree.feature)))
        margins += np.array(tree.value)[nodes]
        booster.trees.append(tree)
        booster.round_aucs.append(pair_auc(rows.labels[own], margins[own]))
    return booster


def fit_in_tasks(
    blocks: DataFrame, held_out: Sequence[int], n_features: int, settings: BoostSettings, weight: float
) -> list[Booster]:
    """Every model in a task of its own."""

    def fit(table: pa.Table) -> pa.Table:
        part = table.column("held_out")[0].as_py()
        booster = fit_in_task(Rows.of(table, n_features), part, settings, weight)
        return pa.table({"held_out": pa.array([part], pa.int32()), "booster": [json.dumps(asdict(booster))]})

    models = F.explode(F.array(*[F.lit(part) for part in held_out])).alias("held_out")
    # One partition per model: groups would otherwise share tasks by chance.
    fitted = (
        blocks.select("*", models).repartitionByRange(len(held_out), "held_out").groupBy("held_out")
        .applyInArrow(fit, "held_out int, booster string").collect()
    )
    found = {row["held_out"]: booster_from(json.loads(row["booster"])) for row in fitted}
    return [found[part] for part in held_out]


def distinct_features(blocks: DataFrame, n_features: int) -> list[list[int]]:
    """Features in groups that have the same bin in every row."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, 4), np.int64)
        for batch in batches:
            for ids, bins in zip(batch.column("ids"), batch.column("bins")):
                start = hashlib.sha256(ids.as_py())
                columns = np.frombuffer(bins.as_py(), np.uint8).reshape(-1, n_features).T
                for feature, column in enumerate(np.ascontiguousarray(columns)):
                    digest = start.copy()
                    digest.update(column)
                    sums[feature] += np.frombuffer(digest.digest()[:16], np.uint32)
        columns = [pa.array(np.arange(n_features)), *map(pa.array, sums.T)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "a", "b", "c", "d"])

    summed = blocks.select("ids", "bins").mapInArrow(digests, "feature long, a long, b long, c long, d long")
    groups: dict[tuple, list[int]] = {}
    for row in sorted(summed.groupBy("feature").agg(*[F.sum(c) for c in "abcd"]).collect()):
        groups.setdefault(tuple(row[1:]), []).append(row["feature"])
    return list(groups.values())


def side_by_side(blocks: DataFrame) -> int:
    """How many tasks can run at the same time and talk to each other, 0 if that may change."""
    context = blocks.sparkSession.sparkContext
    changing = context.getConf().get("spark.dynamicAllocation.enabled", "false") == "true"
    talking = shared_storage(ensure_checkpoint_dir(blocks.sparkSession)) is not None
    return context.defaultParallelism if talking and not changing else 0


class ColumnTask:
    """Fits all models in step with the tasks that have the other columns.

    What to do next only follows from what tasks told each other, so all do the same."""

    def __init__(
        self, rows: Rows, columns: Columns, members: list[list[int]], n_features: int, held_out: Sequence[int],
        settings: BoostSettings, weight: float, boosters: list[Booster], exchange: Exchange,
    ):
        self.rows, self.columns, self.members, self.n_features = rows, columns, members, n_features
        self.held_out, self.settings, self.weight, self.boosters = held_out, settings, weight, boosters
        self.margins = [np.full(len(rows.ids), b.start) for b in boosters]
        self.exchange = exchange

    def fit(self) -> list[Booster]:
        while active := [n for n, b in enumerate(self.boosters) if b.unfinished(self.settings)]:
            growing = {number: self._planted(number) for number in active}
            while waiting := [g for g in growing.values() if not g.grown]:
                offers = self.exchange.tell([g.offers() for g in waiting])
                for place, tree in enumerate(waiting):
                    tree.choose([task[place] for task in offers])
                waiting = [g for g in waiting if not g.grown]
                if waiting:
                    told = self.exchange.tell([list(g.sides().items()) for g in waiting])
                    for place, tree in enumerate(waiting):
                        tree.divide({node: bits for task in told for node, bits in task[place]})
            for number, tree in growing.items():
                self._add(number, tree)
            self._rank(active)
        return self.boosters

    def _planted(self, number: int) -> GrowingTree:
        settings, held_out = self.settings, self.held_out[number]
        tree = len(self.boosters[number].trees)
        allowed = allowed_features(settings, tree, self.n_features)
        features = np.array([next((f for f in equal if allowed[f]), -1) for equal in self.members])
        sample = self.rows.sample(settings, tree, held_out)
        others = np.ones(len(self.rows.ids), bool)
        others[sample] = False
        slopes = self.rows.slopes(self.margins[number], self.weight)
        return GrowingTree(self.columns, features, settings.growth, sample, np.flatnonzero(others), *slopes)

    def _add(self, number: int, growing: GrowingTree) -> None:
        tree, margins = growing.grown, self.margins[number]
        inside = self.rows.parts != self.held_out[number]
        counts = np.zeros(len(tree.feature))
        for leaf, rows, others in growing.leaves():
            margins[rows] += tree.value[leaf]
            margins[others] += tree.value[leaf]
            counts[leaf] += len(rows) + np.count_nonzero(inside[others])
        tree.recount(counts)
        self.boosters[number].trees.append(tree)

    def _rank(self, active: list[int]) -> None:
        """AUC of each model on its own part, every task ranking some of the models."""
        found = []
        for number in active:
            if number % self.exchange.n_tasks == self.exchange.place:
                own = self.rows.parts == self.held_out[number]
                found.append((number, pair_auc(self.rows.labels[own], self.margins[number][own])))
        for number, auc in (pair for task in self.exchange.tell(found) for pair in task):
            self.boosters[number].round_aucs.append(auc)


def fit_by_columns(
    blocks: DataFrame, held_out: Sequence[int], edges: list[list[float]], settings: BoostSettings, weight: float,
    boosters: list[Booster], n_tasks: int,
) -> list[Booster]:
    """All models in one job, whose tasks have some columns of all rows each."""
    n_features = len(edges)
    equal = distinct_features(blocks, n_features)
    widths = [len(edges[members[0]]) + 2 for members in equal]
    groups = dealt(widths, min(n_tasks, len(equal)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for place in range(len(batch)):
                ids, labels, parts, bins = (batch.column(c)[place].as_py() for c in ("ids", "labels", "parts", "bins"))
                bins = np.frombuffer(bins, np.uint8).reshape(-1, n_features)
                for group, columns in enumerate(groups):
                    own = np.ascontiguousarray(bins[:, [equal[c][0] for c in columns]]).tobytes()
                    values = [group], [number], [ids], [labels], [parts], [own]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], names)
                number += 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("block")  # rows in the same order everywhere
        columns = groups[table.column("group")[0].as_py()]
        rows = Rows.of(table, len(columns))
        del table
        own = Columns(np.ascontiguousarray(rows.bins.T), [widths[c] for c in columns], settings.width)
        rows.bins = own.bins.T
        members, exchange = [equal[c] for c in columns], Exchange(folder)
        fitted = ColumnTask(rows, own, members, n_features, held_out, settings, weight, boosters, exchange).fit()
        if exchange.place == 0:
            yield pa.RecordBatch.from_arrays([pa.array([json.dumps(asdict(b)) for b in fitted])], ["booster"])

    folder = scratch_path(blocks.sparkSession, "messages")
    kinds = pa.int32(), pa.int64(), *[pa.binary()] * 4
    names = ["group", "block", "ids", "labels", "parts", "bins"]
    spread = blocks.mapInArrow(deal, "group int, block long, ids binary, labels binary, parts binary, bins binary")
    spread = spread.repartitionById(len(groups), F.col("group"))
    return [booster_from(json.loads(row["booster"])) for row in spread.mapInArrow(fit, "booster string", barrier=True).collect()]


class SpreadRows:
    """Fits all models side by side on rows that stay where they are.

    The log odds of a block's rows follow from the trees so far, so a lost task only adds up
    again what was grown since they were last written.
    """

    def __init__(
        self, blocks: DataFrame, held_out: Sequence[int], n_features: int, settings: BoostSettings, weight: float,
        boosters: list[Booster],
    ):
        self.held_out, self.n_features, self.settings, self.weight = held_out, n_features, settings, weight
        self.boosters = boosters
        self.n_stored = 0
        self.blocks = blocks.withColumn("margins", F.lit(None).cast("binary"))

    def fit(self) -> list[Booster]:
        while active := [n for n, b in enumerate(self.boosters) if b.unfinished(self.settings)]:
            grown = self._grow(active)
            for number, tree in grown.items():
                self.boosters[number].trees.append(tree)
            for number, auc in self._aucs(active).items():
                self.boosters[number].round_aucs.append(auc)
            if len(self.boosters[active[0]].trees) - self.n_stored >= STORED_ROUNDS:
                self._store()
        self._recount()
        return self.boosters

    def _recount(self) -> None:
        """Count all training rows in the leaves; trees were grown on samples."""
        boosters, held_out, n_features = self.boosters, self.held_out, self.n_features

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = Rows.of(batch, n_features)
                for number, booster in enumerate(boosters):
                    inside = rows.bins[rows.parts != held_out[number]]
                    for place, tree in enumerate(booster.trees):
                        nodes, n = np.unique(tree.nodes_of(inside), return_counts=True)
                        keys = np.full(len(n), number), np.full(len(n), place), nodes, n
                        yield pa.RecordBatch.from_arrays([pa.array(k) for k in keys], ["model", "tree", "node", "n"])

        counted = self.blocks.mapInArrow(count, "model long, tree long, node long, n long")
        leaves = [[np.zeros(len(t.feature)) for t in b.trees] for b in boosters]
        for row in counted.groupBy("model", "tree", "node").agg(F.sum("n").alias("n")).collect():
            leaves[row["model"]][row["tree"]][row["node"]] = row["n"]
        for booster, counts in zip(boosters, leaves):
            for tree, leaf_rows in zip(booster.trees, counts):
                tree.recount(leaf_rows)

    def _rows_with_margins(self) -> Callable[[pa.RecordBatch], Iterator[tuple[Rows, np.ndarray]]]:
        """For the blocks of a batch: their rows, and log odds per model."""
        starts = [b.start for b in self.boosters]
        since = [b.trees[self.n_stored :] for b in self.boosters]
        n_features = self.n_features

        def read(batch: pa.RecordBatch) -> Iterator[tuple[Rows, np.ndarray]]:
            for place in range(len(batch)):
                block = batch.slice(place, 1)
                rows, known = Rows.of(block, n_features), block.column("margins")[0].as_py()
                if known is None:
                    margins = np.repeat(np.array(starts)[:, None], len(rows.ids), axis=1)
                else:
                    margins = np.frombuffer(known, np.float64).reshape(len(starts), -1).copy()
                for own, trees in zip(margins, since):
                    for tree in trees:
                        own += np.array(tree.value)[tree.nodes_of(rows.bins)]
                yield rows, margins

        return read

    def _store(self) -> None:
        """Write the rows, in the order of their ids, with the log odds reached."""
        read = self._rows_with_margins()

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, margins in read(batch):
                    values = rows.ids, rows.labels, rows.parts, rows.bins, margins
                    arrays = [pa.array([int(rows.ids[0])]), *(pa.array([v.tobytes()]) for v in values)]
                    yield pa.RecordBatch.from_arrays(arrays, ["block", "ids", "labels", "parts", "bins", "margins"])

        self.blocks = stored(self.blocks.mapInArrow(add, f"{BLOCKS}, margins binary"), "boosting")
        self.n_stored = max(len(b.trees) for b in self.boosters)

    def _grow(self, active: list[int]) -> dict[int, Tree]:
        """The next tree of each active model; one job finds the splits of a level of all."""
        growths = {number: grow(self.settings.growth) for number in active}
        requests = {number: next(growth) for number, growth in growths.items()}
        trees = {}
        while requests:
            found = self._splits(requests)
            for number in list(requests):
                try:
                    requests[number] = growths[number].send(found[number])
                except StopIteration as grown:
                    trees[number] = grown.value
                    del requests[number]
        return trees

    def _splits(self, requests: dict[int, tuple[Tree, list[int]]]) -> dict[int, list[Split | None]]:
        settings, weight, held_out, n_features = self.settings, self.weight, self.held_out, self.n_features
        rounds = {number: len(self.boosters[number].trees) for number in requests}
        wanted = [(number, node) for number, (_, nodes) in requests.items() for node in nodes]
        slices = np.array_split(np.arange(n_features), min(SLICES, n_features))
        read = self._rows_with_margins()

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(wanted), 3, n_features, settings.width))
            for batch in batches:
                for rows, margins in read(batch):
                    for number, (tree, nodes) in requests.items():
                        sample = rows.sample(settings, rounds[number], held_out[number])
                        at = tree.nodes_of(rows.bins[sample])
                        slopes = rows.slopes(margins[number], weight)
                        for node in nodes:
                            place = wanted.index((number, node))
                            sums[place] += histogram(rows.bins, sample[at == node], *slopes, settings.width)
            for place, whole in enumerate(sums):
                for part, features in enumerate(slices):
                    arrays = [pa.array([place], pa.int32()), pa.array([part], pa.int32()), pa.array([whole[:, features].tobytes()])]
                    yield pa.RecordBatch.from_arrays(arrays, ["place", "part", "sums"])

        def best(table: pa.Table) -> pa.Table:
            place, part = (table.column(name)[0].as_py() for name in ("place", "part"))
            features = slices[part]
            whole = sum(np.frombuffer(s.as_py()).reshape(3, len(features), -1) for s in table.column("sums"))
            allowed = allowed_features(settings, rounds[wanted[place][0]], n_features)[features]
            split = best_split(whole, settings.growth, allowed)
            rows = [] if split is None else [{
                "place": place, "gain": split.gain, "feature": int(features[split.feature]), "cut": split.cut,
                "missing_left": split.missing_left, "sums": np.concatenate(split.sums).tolist(),
            }]
            return pa.Table.from_pylist(rows, schema)

        schema = pa.schema([
            ("place", pa.int32()), ("gain", pa.float64()), ("feature", pa.int32()), ("cut", pa.int32()),
            ("missing_left", pa.bool_()), ("sums", pa.list_(pa.float64())),
        ])
        found: dict[int, Split] = {}
        ddl = "place int, gain double, feature int, cut int, missing_left boolean, sums array<double>"
        added = self.blocks.mapInArrow(add_up, "place int, part int, sums binary")
        for row in sorted(added.groupBy("place", "part").applyInArrow(best, ddl).collect(), key=lambda r: r["feature"]):
            if row["place"] not in found or row["gain"] > found[row["place"]].gain:
                sums = np.array(row["sums"])
                found[row["place"]] = Split(row["gain"], row["feature"], row["cut"], row["missing_left"], (sums[:3], sums[3:]))
        return {
            number: [found.get(wanted.index((number, node))) for node in nodes]
            for number, (_, nodes) in requests.items()
        }

    def _aucs(self, active: list[int]) -> dict[int, float | None]:
        """AUC of each model on its own part, from counts of labels per cell of probability."""
        read, held_out = self._rows_with_margins(), self.held_out

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, margins in read(batch):
                    for number in active:
                        own = rows.parts == held_out[number]
                        cell = (AUC_CELLS / (1 + np.exp(-margins[number][own]))).astype(np.int64)
                        values, n = np.unique(2 * cell + rows.labels[own], return_counts=True)
                        arrays = [pa.array(np.full(len(n), number)), pa.array(values), pa.array(n)]
                        yield pa.RecordBatch.from_arrays(arrays, ["model", "cell", "n"])

        cells = self.blocks.mapInArrow(count, "model long, cell long, n long").groupBy("model", "cell").agg(F.sum("n").alias("n"))
        counts = np.zeros((len(self.boosters), AUC_CELLS + 1, 2))
        for row in cells.collect():
            counts[row["model"], row["cell"] // 2, row["cell"] % 2] = row["n"]
        found = {}
        for number in active:
            good, bad = counts[number].T
            below = np.cumsum(good) - good / 2
            pairs = good.sum() * bad.sum()
            found[number] = float((bad * below).sum() / pairs) if pairs else None
        return found


def fit_models(
    matrix: DataFrame, features: Sequence[str], held_out: Sequence[int], settings: BoostSettings,
    key: str = "sk_id_curr", label: str = "label", part: str = "part", weigh_defaults: bool = False,
) -> ModelSet:
    """One model per entry of ``held_out``, on the rows of the other parts.

    ``matrix`` has a unique ``key``, a 0/1 ``label`` and a number below 256 as ``part``. With
    ``weigh_defaults`` defaults weigh as much in total as repayments in training; probabilities
    are corrected for it.
    """
    edges = bin_edges(matrix, features, settings, key)
    blocks = stored(row_blocks(matrix, features, edges, key, label, part), "binned-rows")
    n = {(r[part], r[label]): r["count"] for r in matrix.groupBy(part, label).count().collect()}

    def outside(own: int, value: int) -> int:
        return sum(count for (p, y), count in n.items() if p != own and y == value)

    weights = {outside(own, 0) / max(outside(own, 1), 1) or 1.0 for own in held_out} if weigh_defaults else {1.0}
    if len(weights) > 1:
        raise ValueError("defaults can be weighed for one model at a time")
    weight = weights.pop()
    if sum(n.values()) <= settings.task_rows:
        boosters = fit_in_tasks(blocks, held_out, len(features), settings, weight)
    else:
        new = [new_booster(outside(p, 1), outside(p, 0) + outside(p, 1), weight) for p in held_out]
        n_tasks = side_by_side(blocks) if sum(n.values()) <= settings.column_rows else 0
        if n_tasks:
            boosters = fit_by_columns(blocks, held_out, edges, settings, weight, new, n_tasks)
        else:
            boosters = SpreadRows(blocks, held_out, len(features), settings, weight, new).fit()
    return ModelSet(list(features), edges, boosters)


def mean_probability(
    models: ModelSet, df: DataFrame, keep: Sequence[str], out: str = "p", held_out: str | None = None
) -> DataFrame:
    """``keep`` columns plus the mean default probability of the models; works on streams too.

    With ``held_out``, a column of model numbers, a row is scored by that model alone. Only
    features that trees split on are read.
    """
    used = models.used_features()
    edges = [models.edges[f] for f in used]
    inner = _renumbered(models, used)
    picked = [F.col(held_out).cast("int").alias("__model")] if held_out else []
    source = df.select(*keep, *picked, *[F.col(quoted(models.features[f])).alias(f"__f{f}") for f in used])
    first = len(keep) + len(picked)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = binned(batch.columns[first:], edges) if used else np.zeros((len(batch), 1), np.uint8)
            chances = np.array([1 / (1 + np.exp(-b.margins(bins))) for b in inner])
            if held_out:
                model = batch.column(first - 1).to_numpy(zero_copy_only=False).astype(np.int64)
                p = chances[model, np.arange(len(batch))]
            else:
                p = chances.mean(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(p)], names=schema.names)

    schema = df.select(*keep).schema.add(out, "double")
    return source.mapInArrow(score, schema)


def _renumbered(models: ModelSet, used: list[int]) -> list[Booster]:
    """The boosters, kept trees only, with features numbered by their place in ``used``."""
    place = {feature: n for n, feature in enumerate(used)} | {-1: -1}
    return [
        Booster(
            b.start, [Tree(**{**asdict(t), "feature": [place[f] for f in t.feature]}) for t in b.trees[: b.n_trees]],
            b.round_aucs[: b.n_trees], b.correction,
        )
        for b in models.boosters
    ]


def split_counts(models: ModelSet, number: int = 0) -> dict[str, int]:
    """How many splits of a model's kept trees test each feature."""
    booster = models.boosters[number]
    counts = dict.fromkeys(models.features, 0)
    for tree in booster.trees[: booster.n_trees]:
        for feature in tree.feature:
            if feature >= 0:
                counts[models.features[feature]] += 1
    return counts
