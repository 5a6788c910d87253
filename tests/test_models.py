import itertools
import math
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import boosting, trees
from riskloom.operators.boosting import (
    Booster,
    BoostSettings,
    ModelSet,
    Rows,
    best_round,
    binned,
    fit_in_task,
    fit_models,
    mean_probability,
    pair_auc,
    split_counts,
)
from riskloom.operators.columns import Columns
from riskloom.operators.trees import GrowthSettings, RowsAtHand, Tree
from riskloom.plans import scoring

QUICK = BoostSettings(patience=3, leaves=6, min_rows_per_leaf=10, ridge=1.0, max_trees=12)


def test_best_round_is_the_first_of_the_best():
    assert best_round([0.5, 0.6, 0.55, 0.6]) == 2
    assert best_round([None, 0.4]) == 2 and best_round([None, None]) == 1


def test_training_outlasts_a_long_pause():
    for settings in (scoring.DEFAULT_SETTINGS, scoring.FINAL_SETTINGS):
        pause = round(5 / settings.step_size)
        assert Booster(0.0, round_aucs=[0.6] + [0.59] * pause).unfinished(settings)


def test_equal_features_are_counted_once(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 8, (400, 3)).astype(np.uint8)
    labels = (bins[:, 1] + rng.integers(0, 6, 400) > 6).astype(np.uint8)
    counted = []

    def histogram(bins, *rest, count=trees.histogram):
        counted.append(bins.shape[1])
        return count(bins, *rest)

    monkeypatch.setattr(trees, "histogram", histogram)
    settings = replace(QUICK, feature_sampling=1.0)
    parts = (np.arange(400) % 2).astype(np.uint8)
    alone, repeated = (
        fit_in_task(Rows(np.arange(400), labels, parts, b), 0, settings, 1.0) for b in (bins, np.hstack([bins, bins]))
    )
    assert repeated == alone and any(f >= 0 for f in alone.trees[0].feature)
    assert set(counted) == {3}


def slow_tree(bins, gradient, curvature, settings):
    """Leaf-wise growth with every split of every leaf tried row by row: sets of rows per leaf."""

    def worth(rows):
        return gradient[rows].sum() ** 2 / (curvature[rows].sum() + settings.ridge)

    def best(rows):
        found = (1e-9, None)
        for missing_left, feature, cut in itertools.product((False, True), range(bins.shape[1]), range(1, 8)):
            code = bins[rows, feature]
            left = np.where(code == 0, missing_left, code <= cut)
            if min(left.sum(), (~left).sum()) >= settings.min_rows:
                gain = worth(rows[left]) + worth(rows[~left]) - worth(rows)
                if gain > found[0] + 1e-12:
                    found = (gain, (rows[left], rows[~left]))
        return found

    leaves = [np.arange(len(bins))]
    while len(leaves) < settings.leaves:
        gains = [best(rows) for rows in leaves]
        top = max(range(len(leaves)), key=lambda n: gains[n][0])
        if gains[top][1] is None:
            break
        leaves[top : top + 1] = gains[top][1]
    return {frozenset(rows.tolist()) for rows in leaves}


@pytest.mark.parametrize("seed", range(6))
def test_trees_match_trying_every_split(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 8, (150, 4)).astype(np.uint8)
    gradient, curvature = rng.normal(size=150) + (bins[:, 1] > 4) - (bins[:, 2] == 0), rng.random(150)
    settings = GrowthSettings(leaves=7, min_rows=8)
    tree = RowsAtHand(settings, np.ones(4, bool), 8, bins, np.arange(150), gradient, curvature).grow()
    leaf = tree.nodes_of(bins)
    assert {frozenset(np.flatnonzero(leaf == n).tolist()) for n in set(leaf)} == slow_tree(bins, gradient, curvature, settings)
    for n in set(leaf):
        rows = leaf == n
        assert tree.value[n] == pytest.approx(-0.1 * gradient[rows].sum() / (curvature[rows].sum() + 1))
        assert tree.rows[n] == rows.sum()


def test_auc_of_pairs():
    rng = np.random.default_rng(0)
    labels, scores = rng.integers(0, 2, 60), rng.integers(0, 9, 60)
    pairs = [(a > b) + (a == b) / 2 for a in scores[labels == 1] for b in scores[labels == 0]]
    assert pair_auc(labels, scores) == pytest.approx(np.mean(pairs))
    assert pair_auc(np.ones(3), np.ones(3)) is None


@pytest.fixture(scope="module")
def planted(spark):
    """One default in ten, nearly all of them where ``risk`` is high; some values are missing."""
    rows = [
        (i, int(i % 10 == 0), i // 10 % 4, 5.0 + i % 3 if i % 10 == 0 and i % 70 else float(i % 5),
         float(i * 37 % 101) if i % 6 else None, 1.0)
        for i in range(800)
    ]
    return spark.createDataFrame(rows, "sk_id_curr long, label int, part int, risk double, noise double, constant double")


FEATURES = ["risk", "noise", "constant"]


def test_model_finds_a_planted_signal(planted):
    models = fit_models(planted, FEATURES, [1], QUICK, weigh_defaults=True)
    used = split_counts(models)
    assert used["risk"] > 0 and used["constant"] == 0
    scored = mean_probability(models, planted, ["label"]).toPandas()
    assert pair_auc(scored["label"].to_numpy(), scored["p"].to_numpy()) > 0.9
    plain = mean_probability(fit_models(planted, FEATURES, [1], QUICK), planted, ["label"])
    assert plain.agg(F.avg("p")).first()[0] == pytest.approx(0.1, rel=0.1)


def test_spread_rows_grow_the_same_trees(planted):
    """The same models, grown in a task each and by jobs over rows that stay where they are."""
    rows = planted.repartition(3)
    together = fit_models(rows, FEATURES, [0, 2], QUICK)
    apart = fit_models(rows, FEATURES, [0, 2], replace(QUICK, task_rows=10, column_rows=10))
    for one, other in zip(together.boosters, apart.boosters):
        assert len(one.trees) == len(other.trees)
        for a, b in zip(one.trees, other.trees):
            assert (a.feature, a.cut, a.missing_left, a.rows) == (b.feature, b.cut, b.missing_left, b.rows)
            assert np.allclose(a.value, b.value)


def test_columns_dealt_out_grow_the_same_trees(planted, monkeypatch):
    """One job fits all models, not one for every level of a tree."""
    rows = planted.withColumn("again", F.col("risk")).repartition(3)
    features = [*FEATURES, "again"]
    together = fit_models(rows, features, [0, 2], QUICK)
    monkeypatch.setattr(boosting, "SpreadRows", None)
    by_columns = fit_models(rows, features, [0, 2], replace(QUICK, task_rows=10))
    for one, other in zip(together.boosters, by_columns.boosters, strict=True):
        assert one.round_aucs == pytest.approx(other.round_aucs)
        for a, b in zip(one.trees, other.trees, strict=True):
            assert (a.feature, a.cut, a.missing_left, a.rows) == (b.feature, b.cut, b.missing_left, b.rows)
            assert np.allclose(a.value, b.value)


def test_columns_counted_together_have_the_same_sums():
    rng = np.random.default_rng(4)
    widths = [65, 2, 9, 65, 65, 3, 30]
    bins = np.array([rng.integers(0, width, 70_000) for width in widths]).astype(np.uint8)
    rows, slopes = np.flatnonzero(rng.random(70_000) < 0.97), rng.normal(size=(2, 70_000))
    found = Columns(bins, widths, 65).histogram(rows, *slopes)
    assert np.allclose(found, trees.histogram(bins.T, rows, *slopes, 65))
    assert np.array_equal(found[2], trees.histogram(bins.T, rows, *slopes, 65)[2])


def test_a_pass_over_the_rows_adds_all_sums(monkeypatch):
    """Counting rows, gradients and curvatures apart would take three passes for each pack."""
    rng = np.random.default_rng(5)
    columns = Columns(rng.integers(0, 65, (4, 20_000)).astype(np.uint8), [65] * 4, 65)
    monkeypatch.setattr(np, "bincount", None)
    rows, gradient = np.arange(0, 20_000, 2), rng.normal(size=20_000)
    # Curvatures far apart in size, as where defaults weigh much more than repayments.
    curvature = np.where(rng.random(20_000) < 0.1, 30.0, 1e-4) * rng.random(20_000)
    found = columns.histogram(rows, gradient, curvature)
    for column, sums in zip(columns.bins, found.transpose(1, 0, 2)):
        for value in range(65):
            own = rows[column[rows] == value]
            assert sums[:, value] == pytest.approx([gradient[own].sum(), curvature[own].sum(), len(own)], abs=1e-6)


def test_bins_of_missing_and_unseen_values():
    import pyarrow as pa

    column = pa.array([None, float("nan"), -5.0, 1.0, 1.5, 2.0, 99.0])
    assert binned([column], [[1.0, 2.0]])[:, 0].tolist() == [0, 0, 1, 1, 2, 2, 3]


def test_deciles_hold_every_row_and_default(spark):
    oof = spark.createDataFrame([(i, int(i % 9 == 0), i // 3 / 100) for i in range(200)],
                                "sk_id_curr long, label int, p double")
    rows = scoring.decile_report(oof).orderBy("decile").collect()
    assert [r["decile"] for r in rows] == list(range(1, 11))
    assert sum(r["n"] for r in rows) == 200
    assert sum(r["n_default"] for r in rows) == 23
    assert all(a["p_max"] < b["p_min"] for a, b in zip(rows, rows[1:]))


def test_wide_rows_are_computed_and_written_once(spark, monkeypatch):
    """Parts of the labelled rows are known first, from the applicants alone."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    written = []

    def stored(df, name, write=scoring.stored):
        written.append((len(df.columns), df._jdf.queryExecution().optimizedPlan().toString()))
        return write(df, name)

    monkeypatch.setattr(scoring, "stored", stored)
    matrix, features = scoring.v2_one_hot_matrix(spark, root)
    model, kept = scoring.train_final_model(matrix, features, replace(QUICK, max_trees=2))
    (_, labels), (_, rows) = written
    assert "sk_id_prev" not in labels and "amt_payment" not in labels
    assert rows.count("amt_payment") and rows.count("Union") == 1
    assert kept.count() == matrix.count()
    assert kept.where("held_out IS NOT NULL").count() == model.n_train + model.n_valid


def test_fold_importance_ranks(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = scoring.fold_importance(spark, root).collect()
    for fold in range(5):
        mine = sorted((r for r in rows if r["fold"] == fold), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        keys = [(-r["importance"], r["feature"]) for r in mine]
        assert keys == sorted(keys)
