"""Property checks against brute force on small generated score sets."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.operators.metrics import ranking_metrics
from riskloom.operators.ordered import cumulative_sums, exact_quantiles
from riskloom.operators.rollup import aggregate_table, recent_rollup
from riskloom.operators.splits import stratified_folds

rows_strategy = st.lists(
    st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]), st.integers(0, 1)),
    min_size=2,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@SETTINGS
@given(rows=rows_strategy)
def test_auc_equals_pair_counting(spark, rows):
    df = spark.createDataFrame([(i, p, y) for i, (p, y) in enumerate(rows)], "id bigint, p double, y int")
    got = ranking_metrics(df.repartition(3)).first()["auc"]
    want = _brute_auc(rows)
    assert (got is None and want is None) or abs(got - want) < 1e-12


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_running_totals_and_quantiles_match_sorting(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id bigint, v double")
    df = df.withColumn("one", df.id * 0 + 1)
    got = {r["id"]: r["cum_one"] for r in cumulative_sums(df, "v", ["one"], tiebreak=["id"],
                                                          buckets=4).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert got == {i: rank + 1 for rank, i in enumerate(order)}
    many = {r["id"]: r["cum_one"] for r in cumulative_sums(df, "v", ["one"], tiebreak=["id"],
                                                           rows_per_bucket=2).collect()}
    assert many == got
    s = sorted(values)
    for f, q in zip([0.0, 0.3, 0.5, 1.0], exact_quantiles(df, "v", [0.0, 0.3, 0.5, 1.0])):
        pos = f * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        assert abs(q - (s[lo] + (s[hi] - s[lo]) * (pos - lo))) < 1e-9


def test_shares_add_to_one_and_order_does_not_matter(spark, sf001):
    prev = spark.read.parquet(f"{sf001}/previous_application.parquet")
    block = aggregate_table(prev, "sk_id_curr", "prev")
    shuffled = aggregate_table(prev.repartition(7).orderBy("amt_credit"), "sk_id_curr", "prev")
    # Sums may differ in the last bits when rows arrive in another order.
    a, b = block.alias("a"), shuffled.alias("b")
    value_cols = [c for c in block.columns if c != "sk_id_curr"]
    off = " + ".join(
        f"CASE WHEN a.`{c}` <=> b.`{c}` OR abs(a.`{c}` - b.`{c}`) <= 1e-9 * greatest(1, abs(a.`{c}`))"
        f" THEN 0 ELSE 1 END" for c in value_cols
    )
    joined = a.join(b, "sk_id_curr", "full")
    assert joined.count() == block.count() == shuffled.count()
    assert joined.selectExpr(f"sum({off}) AS bad").first()["bad"] == 0
    share_cols = [c for c in block.columns if c.startswith("prev__name_contract_status_")]
    total = block.selectExpr(f"max(abs(({' + '.join('`' + c + '`' for c in share_cols)}) - 1)) AS d").first()["d"]
    assert total < 1e-9


def test_fused_windows_equal_separate_windows(spark, sf001):
    pos = spark.read.parquet(f"{sf001}/pos_cash_balance.parquet")
    fused = recent_rollup(pos, "sk_id_curr", "months_balance", "pos", (6, 12))
    for w in (6, 12):
        alone = recent_rollup(pos, "sk_id_curr", "months_balance", "pos", (w,))
        cols = [c for c in alone.columns]
        left = fused.select(*cols).where(f"pos_last{w}__sk_dpd__count IS NOT NULL")
        assert left.exceptAll(alone).count() == 0 and alone.exceptAll(left).count() == 0


def test_folds_ignore_partitioning(spark, sf001):
    app = spark.read.parquet(f"{sf001}/application_train.parquet").selectExpr(
        "sk_id_curr", "target AS label")
    a = stratified_folds(app, 5, 42)
    b = stratified_folds(app.repartition(5).orderBy("label"), 5, 42)
    c = stratified_folds(app, 5, 7)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0


@SETTINGS
@given(rows=rows_strategy)
def test_capture_equals_sorting(spark, rows):
    from riskloom.operators.metrics import risk_capture

    data = [(i * 7 % 101, p, y) for i, (p, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "sk_id_curr bigint, p double, y int")
    got = {r["top_pct"]: (r["n_customers"], r["bad_captured"]) for r in risk_capture(df).collect()}
    ordered = sorted(data, key=lambda r: (-r[1], r[0]))
    for k in (1, 2, 5, 10, 15, 20, 30, 40, 50):
        m = -(-len(data) * k // 100)
        assert got[k] == (m, sum(r[2] for r in ordered[:m]))


continuous_rows = st.lists(
    st.tuples(st.floats(0.0, 1.0, allow_nan=False), st.integers(0, 1)), min_size=2, max_size=60
)


@SETTINGS
@given(rows=continuous_rows)
def test_approx_auc_within_stated_error(spark, rows):
    from riskloom.operators.metrics import approx_roc_auc

    df = spark.createDataFrame(rows, "p double, y int")
    exact = ranking_metrics(df).first()["auc"]
    approx = approx_roc_auc(df).first()
    assert approx["n"] == len(rows) and approx["n_pos"] == sum(y for _, y in rows)
    assert (exact is None and approx["auc"] is None) or abs(exact - approx["auc"]) <= 0.002


@SETTINGS
@given(rows=continuous_rows)
def test_ece_equals_loop_over_bins(spark, rows):
    from riskloom.operators.metrics import expected_calibration_error

    df = spark.createDataFrame(rows, "p double, y int")
    got = expected_calibration_error(df).first()["ece"]
    want = 0.0
    for b in range(15):
        lo, hi = b / 15, (b + 1) / 15
        members = [(p, y) for p, y in rows if lo <= p < hi or (b == 14 and p == 1.0)]
        if members:
            mean_y = sum(y for _, y in members) / len(members)
            mean_p = sum(p for p, _ in members) / len(members)
            want += len(members) / len(rows) * abs(mean_y - mean_p)
    assert abs(got - want) < 1e-12


def _pav(points):
    """Weighted pool-adjacent-violators over (x, mean, weight) sorted by x."""
    blocks = []
    for x, m, w in points:
        blocks.append([m * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, w2, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w2
            blocks[-1][2] += xs
    return {x: s / w for s, w, xs in blocks for x in xs}


@SETTINGS
@given(rows=rows_strategy)
def test_isotonic_equals_pav(spark, rows):
    from riskloom.operators.calibration import isotonic_table

    df = spark.createDataFrame(rows, "p double, y int")
    got = {r["p"]: r["fitted"] for r in isotonic_table(df).collect()}
    groups = {}
    for p, y in rows:
        groups.setdefault(p, []).append(y)
    points = [(p, sum(ys) / len(ys), len(ys)) for p, ys in sorted(groups.items())]
    want = _pav(points)
    assert set(got) == set(want)
    assert all(abs(got[x] - want[x]) < 1e-9 for x in want)


def _brute_ap(rows):
    pos_total = sum(y for _, y in rows)
    if pos_total == 0:
        return None
    ap = 0.0
    for t in sorted({p for p, _ in rows}, reverse=True):
        at = [y for p, y in rows if p == t]
        above = [y for p, y in rows if p >= t]
        ap += sum(at) * (sum(above) / len(above))
    return ap / pos_total


@SETTINGS
@given(rows=st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([0.1, 0.4, 0.6, 0.9]),
              st.integers(0, 1)),
    min_size=1, max_size=50))
def test_group_report_equals_loops(spark, rows):
    from riskloom.operators.metrics import group_report

    df = spark.createDataFrame(rows, "g string, p double, y int")
    got = {r["g"]: r for r in group_report(df, "g", min_rows=3).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        mine = [(p, y) for gg, p, y in rows if gg == g]
        ys = [y for _, y in mine]
        if len(mine) < 3 or len(set(ys)) < 2:
            continue
        want[g] = (len(mine), _brute_auc(mine), _brute_ap(mine),
                   sum((p - y) ** 2 for p, y in mine) / len(mine))
    assert set(got) == set(want)
    for g, (n, auc, ap, brier) in want.items():
        r = got[g]
        assert r["n"] == n
        assert abs(r["auc"] - auc) < 1e-12 and abs(r["pr_auc"] - ap) < 1e-12
        assert abs(r["brier"] - brier) < 1e-12


@settings(max_examples=300, deadline=None)
@given(counts=st.dictionaries(st.integers(0, 3), st.integers(0, 10_000), min_size=1, max_size=4),
       share=st.sampled_from([0.15, 0.2, 0.1, 0.33]))
def test_holdout_quotas(counts, share):
    from fractions import Fraction

    from riskloom.operators.splits import holdout_quotas

    quotas = holdout_quotas(counts, share)
    total = sum(counts.values())
    exact = Fraction(str(share)) * total
    assert sum(quotas.values()) == -(-exact.numerator // exact.denominator)
    for label, n in counts.items():
        assert abs(quotas[label] - Fraction(str(share)) * n) < 1
        assert 0 <= quotas[label] <= n
