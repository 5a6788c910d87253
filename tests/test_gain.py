"""Comparing two scores of the same applicants, and two groups of applicants."""

import math
import threading

import numpy as np
import pytest

from riskloom.plans import scoring
from riskloom.operators.boosting import pair_auc
from riskloom.operators.metrics import auc_gain
from riskloom.plans.scoring import mean_contributions


def test_gain_matches_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    y = (rng.random(90) < 0.3).astype(int)
    scores = [rng.integers(0, 12, 90) / 12 + 0.2 * y * n for n in (1, 2)]
    tables = [
        spark.createDataFrame([(i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))], "id long, y int, p double")
        for s in scores
    ]
    n, old, new, gain, error, chance = auc_gain(*tables, "id")
    assert n == 90 and old == pytest.approx(pair_auc(y, scores[0])) and new == pytest.approx(pair_auc(y, scores[1]))
    wins = [(s[y == 1][:, None] > s[y == 0]) + (s[y == 1][:, None] == s[y == 0]) / 2 for s in scores]
    change = wins[1] - wins[0]
    variance = sum(change.mean(axis=axis).var(ddof=1) / change.shape[1 - axis] for axis in (0, 1))
    assert error == pytest.approx(math.sqrt(variance)) and gain == pytest.approx(change.mean())
    assert chance == pytest.approx(math.erfc(abs(gain) / error / math.sqrt(2)))
    same = auc_gain(tables[0], tables[0], "id")
    assert same[3] == 0 and same[4] == 0 and same[5] is None
    assert auc_gain(*(t.where("y = 0") for t in tables), "id")[1:] == (None,) * 5


def test_gap_between_genders(spark):
    rows = [("F", None, 1.0, 0.8), ("F", "a", 0.5, 0.8), ("F", None, 1.0, 0.6), ("M", None, 1.0, 0.5), ("M", "b", -1.0, 0.5)]
    parts = spark.createDataFrame(rows, "gender string, feature string, contribution double, p double")
    found = {r.feature: r for r in mean_contributions(parts, ["a", "b"]).collect()}
    assert (found["a"].mean_f, found["a"].mean_m, found["a"].gap) == (0.25, 0.0, -0.25)
    assert found["b"].gap == -1.0
    assert found[None].mean_f == pytest.approx((math.log(4) + math.log(1.5)) / 2) and found[None].mean_m == pytest.approx(0)
    only = {r.feature: r for r in mean_contributions(parts.where("gender = 'F'"), ["a"]).collect()}
    assert only["a"].mean_m is None and only["a"].gap is None and only["a"].mean_f == 0.25


def test_feature_sets_are_fitted_side_by_side(spark, monkeypatch):
    rows = spark.range(600).selectExpr(
        "id AS sk_id_curr", "IF(id % 10 = 0, 'test', 'train') AS split", "IF(id % 10 = 0, NULL, CAST(id % 7 < 2 AS INT)) AS label",
        *[f"CAST(id % 7 + id % {n} AS FLOAT) AS form{n}" for n in range(11, 19)], "CAST(id % 7 AS FLOAT) AS inst2__late",
    )
    names = rows.columns[3:]
    monkeypatch.setattr(scoring, "v3_matrix", lambda *_: (rows, names))
    monkeypatch.setattr(scoring, "features_v2", lambda *_: rows.drop("inst2__late"))
    together, alone = threading.Barrier(3, timeout=60), scoring.cross_validate

    def meet(matrix, features):
        together.wait()  # fails unless all three sets are being fitted
        return alone(matrix, features)

    monkeypatch.setattr(scoring, "cross_validate", meet)
    found = {name: sorted(oof.collect()) for name, oof in scoring.feature_set_scores(spark, "").items()}
    assert list(found) == ["v1", "v2", "v3"] and found["v1"] == found["v2"]
    assert found["v3"] == sorted(alone(rows, names).oof.collect()) != found["v1"]
