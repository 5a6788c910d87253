"""Small hand-worked cases for the rules each operator keeps."""

import math

from riskloom.functions.expressions import age_band, delinquency_flag, to_float32
from riskloom.functions.names import clean_name
from riskloom.operators.calibration import isotonic_table
from riskloom.operators.derive import payment_behaviour, recent_rows
from riskloom.operators.encode import numeric_matrix, prepare_base
from riskloom.operators.joins import attach_features
from riskloom.operators.metrics import (
    expected_calibration_error,
    pointwise_metrics,
    ranking_metrics,
    risk_capture,
)
from riskloom.operators.rollup import aggregate_table, recent_rollup, two_level_rollup


def test_rollup_and_join_rules(spark):
    history = spark.createDataFrame(
        [(1, 10.0, "a"), (1, None, "b"), (1, 30.0, None), (2, None, "a"), (None, 5.0, "c")],
        "id bigint, amt double, kind string",
    )
    entities = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    block = aggregate_table(history, "id", "h")
    rows = {r["id"]: r for r in attach_features(entities, [block], "id", narrow=False).collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one["h__amt__count"], one["h__amt__mean"], one["h__amt__sum"]) == (2, 20.0, 40.0)
    assert math.isclose(one["h__kind_a__mean"], 1 / 3) and one["h__kind_c__mean"] == 0.0
    assert math.isclose(one["h__kind_nan__mean"], 1 / 3)
    assert two["h__amt__count"] == 0 and two["h__amt__sum"] == 0.0 and two["h__amt__min"] is None
    assert two["h__kind_a__mean"] == 1.0
    assert all(three[c] is None for c in block.columns if c != "id")
    names = [c for c in block.columns if c != "id"]
    assert names[:5] == [f"h__amt__{s}" for s in ("count", "mean", "min", "max", "sum")]
    assert names[5:] == ["h__kind_a__mean", "h__kind_b__mean", "h__kind_c__mean",
                         "h__kind_nan__mean"]


def test_payment_rules(spark):
    rows = spark.createDataFrame(
        [(1, -30.0, -25.0, 100.0, 80.0), (1, -30.0, -30.0, 100.0, 100.0),
         (1, -30.0, None, 100.0, None), (1, -30.0, -31.0, 0.0, 5.0)],
        "sk_id_curr bigint, days_instalment double, days_entry_payment double, "
        "amt_instalment double, amt_payment double",
    )
    out = payment_behaviour(rows).collect()
    assert [(r["payment_delay"], r["late_flag"], r["underpay_flag"]) for r in out] == [
        (5.0, 1, 1), (0.0, 0, 0), (None, 0, 0), (-1.0, 0, 0)
    ]
    assert math.isclose(out[3]["payment_ratio"], 5e6, rel_tol=1e-6)


def test_metric_example(spark):
    scored = spark.createDataFrame(
        [(1, 0.1, 0), (2, 0.35, 1), (3, 0.4, 0), (4, 0.8, 1)], "sk_id_curr bigint, p double, y int"
    )
    r = ranking_metrics(scored).first()
    assert (r["auc"], r["ks"]) == (0.75, 0.5)
    assert math.isclose(r["average_precision"], 0.833333, abs_tol=1e-6)
    pm = pointwise_metrics(scored).first()
    assert math.isclose(pm["brier"], 0.158125) and math.isclose(pm["logloss"], 0.472288, abs_tol=1e-6)
    assert math.isclose(expected_calibration_error(scored).first()["ece"], 0.3375)
    cap = {c["top_pct"]: c for c in risk_capture(scored).collect()}
    assert (cap[1]["n_customers"], cap[1]["bad_capture_rate"], cap[1]["precision_in_top"]) == (
        1, 0.5, 1.0)
    assert (cap[50]["n_customers"], cap[50]["bad_capture_rate"], cap[50]["precision_in_top"]) == (
        2, 0.5, 0.5)


def test_ties_count_half_and_ks_at_distinct_scores(spark):
    scored = spark.createDataFrame([(1, 0.5, 0), (2, 0.5, 1)], "sk_id_curr bigint, p double, y int")
    r = ranking_metrics(scored).first()
    assert (r["auc"], r["ks"]) == (0.5, 0.0)
    one_class = spark.createDataFrame([(1, 0.5, 0)], "sk_id_curr bigint, p double, y int")
    r = ranking_metrics(one_class).first()
    assert r["auc"] is None and r["ks"] is None and r["average_precision"] is None


def test_capture_breaks_ties_by_key(spark):
    # Ten rows at one score; the top 20% is the two smallest keys.
    rows = [(k, 0.5, 1 if k in (3, 9) else 0) for k in range(10, 0, -1)]
    scored = spark.createDataFrame(rows, "sk_id_curr bigint, p double, y int")
    cap = {c["top_pct"]: c for c in risk_capture(scored).collect()}
    assert cap[20]["bad_captured"] == 0 and cap[30]["bad_captured"] == 1
    assert cap[10]["n_customers"] == 1


def test_recent_window_rules(spark):
    months = ["-13", "-12", "-7", "-6", "-1", "2", None, "x"]
    df = spark.createDataFrame([(1, m) for m in months], "id bigint, m string")
    assert sorted(r["m"] for r in recent_rows(df, "m", 6).collect()) == [-6.0, -1.0, 2.0]
    only_old = spark.createDataFrame([(2, -9)], "id bigint, m int")
    block = recent_rollup(only_old, "id", "m", "w").first()
    assert block["w_last6__m__count"] is None and block["w_last6__m__sum"] is None
    assert block["w_last12__m__count"] == 1


def test_two_level_mean_of_means(spark):
    child = spark.createDataFrame([(1, 10), (1, 11), (1, 12)], "entity bigint, child bigint")
    grand = spark.createDataFrame([(10, 1), (11, 0), (11, 0), (11, 0)], "child bigint, flag int")
    row = two_level_rollup(child, grand, "child", "entity", "g", "e").first()
    assert row["e__g__flag__mean__mean"] == 0.5
    assert row["e__g__flag__mean__count"] == 2


def test_scalar_edges(spark):
    df = spark.createDataFrame(
        [(1e300, "0", 17.9), (float("-inf"), "1", 18.0), (1.5, "5", 25.0), (None, "C", 120.0),
         (2.0, "X", 50.0), (3.0, None, None)],
        "x double, s string, age double",
    )
    out = df.select(
        to_float32("x").alias("f"), delinquency_flag("s").alias("d"), age_band("age").alias("b")
    ).collect()
    assert [r["f"] for r in out][:3] == [None, None, 1.5]
    assert [r["d"] for r in out] == [0, 1, 1, 0, 0, 0]
    assert [r["b"] for r in out][:4] == [None, "[18, 25)", "[25, 35)", None]
    assert clean_name("Cash loans (x)") == "Cash_loans_x"
    assert clean_name("pos_last6__SK_DPD__max") == "pos_last6_SK_DPD_max"


def test_joint_codes_share_one_vocabulary(spark):
    train = spark.createDataFrame([(1, 0, "a"), (2, 1, "b"), (3, 0, None)],
                                  "sk_id_curr bigint, target int, c string")
    test = spark.createDataFrame([(4, "b")], "sk_id_curr bigint, c string")
    matrix, names = numeric_matrix(prepare_base(train, test))
    codes = {r["sk_id_curr"]: r["c"] for r in matrix.collect()}
    assert codes == {1: 0.0, 2: 1.0, 3: -1.0, 4: 1.0} and names == ["c"]


def test_isotonic_hand_case(spark):
    scored = spark.createDataFrame(
        [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.6, 1)], "p double, y int"
    )
    fitted = {r["p"]: r["fitted"] for r in isotonic_table(scored).collect()}
    assert fitted[0.1] == 0.0 and math.isclose(fitted[0.2], 1 / 3)
    assert math.isclose(fitted[0.3], 1 / 3) and fitted[0.6] == 1.0


def test_group_report_thresholds(spark):
    from riskloom.operators.metrics import group_report

    rows = []
    for g, n, mixed in (("a", 499, True), ("b", 500, True), ("c", 600, False), (None, 500, True)):
        for i in range(n):
            rows.append((g, (i % 97) / 97.0, (i % 3 == 0) if mixed else 0))
    df = spark.createDataFrame(
        [(g, p, int(y)) for g, p, y in rows], "g string, p double, y int"
    )
    kept = {r["g"] for r in group_report(df, "g").collect()}
    assert kept == {"b", None}
