"""Evaluation of default-probability scores, as distributed aggregates.

Every operator takes a scored DataFrame with an integer label ``y`` (1 =
defaulted) and a probability ``p``, plus optional grouping columns, and
returns a small DataFrame. Ranking metrics (ROC AUC, average precision, KS)
are computed from one table of label counts per distinct score and the
running totals of that table (see ``ordered``), so tied scores always form
one threshold and no step needs all rows in one task.

For each distinct score, from the highest down, ``pos``/``neg`` are its label
counts, ``tp``/``fp`` the running totals including it, ``P``/``N`` the totals:

* AUC = sum(neg * (2 tp - pos)) / (2 P N); a tied pair counts one half.
* AP  = sum(pos * tp / (tp + fp)) / P, the step-wise (not trapezoid) area.
* KS  = max |tp / P - fp / N|, taken only at distinct scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import cumulative_sums, join_on
from riskloom.session import stored

LOG_LOSS_CLIP = 0.000001
CAPTURE_CUTOFFS = (1, 2, 5, 10, 15, 20, 30, 40, 50)
ECE_BINS = 15


def _valid(scored: DataFrame, y: str, p: str) -> DataFrame:
    return scored.where(F.col(p).isNotNull() & F.col(y).isNotNull())


def score_label_counts(
    scored: DataFrame, groups: Sequence[str] = (), y: str = "y", p: str = "p"
) -> DataFrame:
    """One row per (group, distinct score): ``pos`` and ``neg`` label counts.

    This is a partial-then-final aggregate, so a score held by a third of all
    rows costs one row per task before the shuffle.
    """
    yy = F.col(y).cast("long")
    return (
        _valid(scored, y, p)
        .groupBy(*groups, F.col(p).cast("double").alias("p"))
        .agg(F.sum(yy).alias("pos"), F.sum(F.lit(1) - yy).alias("neg"))
    )


def ranking_curve(
    scored: DataFrame, groups: Sequence[str] = (), y: str = "y", p: str = "p"
) -> DataFrame:
    """Per distinct score: ``pos``, ``neg``, ``tp`` and ``fp`` (running totals
    from the highest score down, including the score itself)."""
    counts = score_label_counts(scored, groups, y, p)
    curve = cumulative_sums(counts, "p", ["pos", "neg"], groups, descending=True)
    return curve.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def ranking_metrics(
    scored: DataFrame, groups: Sequence[str] = (), y: str = "y", p: str = "p"
) -> DataFrame:
    """Per group: ``n``, ``n_pos``, ``auc``, ``average_precision``, ``ks``.

    AUC and KS are NULL when a label is absent; AP is NULL without defaults.
    """
    groups = list(groups)
    counts = score_label_counts(scored, groups, y, p)
    joined = (
        cumulative_sums(counts, "p", ["pos", "neg"], groups, descending=True, total_prefix="all_")
        .withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp", "all_pos": "__P", "all_neg": "__N"})
    )
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    P, N = F.col("__P").cast("double"), F.col("__N").cast("double")
    agg = joined.groupBy(*groups).agg(
        F.coalesce(F.first("__P"), F.lit(0)).alias("__P"),
        F.coalesce(F.first("__N"), F.lit(0)).alias("__N"),
        F.sum(neg * (F.lit(2.0) * tp - pos)).alias("__auc_num"),
        F.sum(pos * tp / (tp + fp)).alias("__ap_num"),
        F.max(F.abs(F.try_divide(tp, P) - F.try_divide(fp, N))).alias("__ks"),
    )
    both = (F.col("__P") > 0) & (F.col("__N") > 0)
    Pd, Nd = F.col("__P").cast("double"), F.col("__N").cast("double")
    return agg.select(
        *groups,
        (F.col("__P") + F.col("__N")).cast("bigint").alias("n"),
        F.col("__P").cast("bigint").alias("n_pos"),
        F.when(both, F.col("__auc_num") / (F.lit(2.0) * Pd * Nd)).alias("auc"),
        F.when(F.col("__P") > 0, F.col("__ap_num") / Pd).alias("average_precision"),
        F.when(both, F.col("__ks")).alias("ks"),
    )


def placements(scored: DataFrame, key: str, y: str = "y", p: str = "p") -> DataFrame:
    """``key, y, placement``: for a defaulter the share of others scored lower, for the others
    the share of defaulters scored higher; ties count one half. Both have the AUC as mean."""
    curve = stored(ranking_curve(scored, y=y, p=p), "curve")
    n_pos, n_neg = curve.agg(F.sum("pos"), F.sum("neg")).first()
    lower = (F.lit(n_neg) - F.col("fp") + F.col("neg") / 2) / F.lit(n_neg)
    higher = (F.col("tp") - F.col("pos") / 2) / F.lit(n_pos)
    at = curve.select(F.col("p").alias("__p"), F.when(F.lit(bool(n_neg)), lower).alias("lower"),
                      F.when(F.lit(bool(n_pos)), higher).alias("higher"))
    rows = _valid(scored, y, p).select(key, F.col(y).alias("y"), F.col(p).cast("double").alias("__p"))
    placement = F.when(F.col("y") == 1, F.col("lower")).otherwise(F.col("higher"))
    return rows.join(at, "__p").select(key, "y", placement.alias("placement"))


def auc_gain(
    baseline: DataFrame, challenger: DataFrame, key: str, y: str = "y", p: str = "p"
) -> tuple[int, float | None, float | None, float | None, float | None, float | None]:
    """``n``, both AUCs, their difference, its standard error and two-sided p-value, for two
    scores of the same rows.

    The error follows from how much the placements of the same row differ between the scores
    (DeLong's method), so no pair of rows is ever compared.
    """
    old = placements(baseline, key, y, p).withColumnRenamed("placement", "old")
    both = old.join(placements(challenger, key, y, p).select(key, F.col("placement").alias("new")), key)
    change = F.col("new") - F.col("old")
    sides = {
        r["y"]: r
        for r in both.groupBy("y").agg(
            F.count("*").alias("n"), F.avg("old").alias("old"), F.avg("new").alias("new"),
            F.var_samp(change).alias("variance"),
        ).collect()
    }
    n = sum(r["n"] for r in sides.values())
    if len(sides) < 2:
        return n, None, None, None, None, None
    old_auc, new_auc = sides[1]["old"], sides[1]["new"]
    gain, error, chance = new_auc - old_auc, None, None
    if min(r["n"] for r in sides.values()) > 1:
        error = math.sqrt(sum(r["variance"] / r["n"] for r in sides.values()))
        chance = math.erfc(abs(gain / error) / math.sqrt(2)) if error else None
    return n, old_auc, new_auc, gain, error, chance


def gini(auc: str | Column = "auc") -> Column:
    auc = F.col(auc) if isinstance(auc, str) else auc
    return F.lit(2.0) * auc - F.lit(1.0)


def clipped(p: Column, eps: float = LOG_LOSS_CLIP) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(y: Column, p: Column) -> Column:
    q = clipped(p.cast("double"))
    yd = y.cast("double")
    return -(yd * F.log(q) + (F.lit(1.0) - yd) * F.log(F.lit(1.0) - q))


def ece_bin(p: Column, n_bins: int = ECE_BINS) -> Column:
    """Bin ``b`` holds ``b/n <= p < (b+1)/n``; the last also holds ``p = 1``;
    scores outside ``[0, 1]`` get NULL. ``floor(p * n)`` is corrected by
    comparing with the exact edges ``b / n`` so rounding never moves a score."""
    raw = F.floor(p * F.lit(float(n_bins))).cast("int")
    lower = raw.cast("double") / F.lit(float(n_bins))
    upper = (raw + 1).cast("double") / F.lit(float(n_bins))
    fixed = F.when(p < lower, raw - 1).when(p >= upper, raw + 1).otherwise(raw)
    inside = (p >= F.lit(0.0)) & (p <= F.lit(1.0))
    return F.when(inside, F.least(fixed, F.lit(n_bins - 1)))


def pointwise_metrics(
    scored: DataFrame, groups: Sequence[str] = (), y: str = "y", p: str = "p"
) -> DataFrame:
    """Per group: ``n``, ``brier``, ``logloss``, ``mean_pred``, ``target_rate``."""
    pp, yy = F.col(p).cast("double"), F.col(y).cast("double")
    return (
        _valid(scored, y, p)
        .groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.pow(pp - yy, 2)).alias("brier"),
            F.avg(log_loss_term(F.col(y), pp)).alias("logloss"),
            F.avg(pp).alias("mean_pred"),
            F.avg(yy).alias("target_rate"),
        )
    )


def expected_calibration_error(
    scored: DataFrame,
    groups: Sequence[str] = (),
    n_bins: int = ECE_BINS,
    y: str = "y",
    p: str = "p",
) -> DataFrame:
    """Per group ``ece``: over non-empty equal-width bins, the share of all
    rows in the bin times |mean label - mean score|. Scores outside [0, 1]
    fall in no bin but count in the divisor."""
    groups = list(groups)
    pp, yy = F.col(p).cast("double"), F.col(y).cast("double")
    per_bin = (
        _valid(scored, y, p)
        .groupBy(*groups, ece_bin(pp, n_bins).alias("__bin"))
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.sum(yy).alias("__sy"),
            F.sum(pp).alias("__sp"),
        )
    )
    in_bin = F.col("__bin").isNotNull()
    return per_bin.groupBy(*groups).agg(
        (
            F.coalesce(F.sum(F.when(in_bin, F.abs(F.col("__sy") - F.col("__sp")))), F.lit(0.0))
            / F.sum("__n")
        ).alias("ece")
    )


def group_report(
    scored: DataFrame,
    group_col: str,
    min_rows: int = 500,
    y: str = "y",
    p: str = "p",
) -> DataFrame:
    """Score quality per group: ``n, target_rate, mean_pred, auc, pr_auc,
    brier``. Groups under ``min_rows`` rows or with one label are skipped;
    the NULL group is kept like any other; best AUC first."""
    ranks = ranking_metrics(scored, [group_col], y, p).select(
        group_col, "auc", F.col("average_precision").alias("pr_auc"), "n_pos"
    )
    points = pointwise_metrics(scored, [group_col], y, p)
    joined = join_on(points, ranks, [group_col]).where(
        (F.col("n") >= min_rows) & (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n"))
    )
    return joined.select(
        group_col,
        F.col("n").cast("bigint").alias("n"),
        "target_rate",
        "mean_pred",
        "auc",
        "pr_auc",
        "brier",
    ).orderBy(F.col("auc").desc(), F.col(group_col).asc_nulls_first())


def risk_capture(
    scored: DataFrame,
    cutoffs: Sequence[int] = CAPTURE_CUTOFFS,
    key: str = "sk_id_curr",
    y: str = "y",
    p: str = "p",
) -> DataFrame:
    """Share of all defaulters among the top ``k`` percent highest scores.

    Rows are ordered by score descending, ties by ``key`` ascending; the top
    ``k`` percent is ``m = ceil(N k / 100)`` rows (exact integer ceiling).
    Columns: ``top_pct, n_customers, bad_captured, bad_capture_rate,
    precision_in_top``.

    Only whole distinct scores are counted from the per-score table; the one
    score group that each cut-off splits is ordered by key with the same
    bucketed running totals, so no step sorts all rows in one task.
    """
    valid = _valid(scored, y, p).select(
        F.col(key), F.col(y).cast("long").alias("y"), F.col(p).cast("double").alias("p")
    )
    counts = valid.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"))
    cum = cumulative_sums(counts, "p", ["n", "pos"], descending=True)
    tot = counts.agg(F.sum("n").alias("N"), F.sum("pos").alias("P")).first()
    total_n, total_pos = int(tot["N"] or 0), int(tot["P"] or 0)
    cut = {k: (total_n * k + 99) // 100 for k in cutoffs}
    ms = sorted(set(m for m in cut.values() if m > 0))
    # For each m: the score group holding row m, rows and defaulters above it.
    m_arr = F.array(*[F.lit(m) for m in ms]) if ms else F.array().cast("array<bigint>")
    hits = cum.select(
        "p",
        "n",
        "pos",
        "cum_n",
        "cum_pos",
        F.explode(
            F.filter(m_arr, lambda m: (m > F.col("cum_n") - F.col("n")) & (m <= F.col("cum_n")))
        ).alias("m"),
    ).collect()
    at = {row["m"]: row for row in hits}
    partial = {}
    for m, row in at.items():
        above = row["cum_n"] - row["n"]
        need = m - above
        partial[m] = (row["p"], need, row["cum_pos"] - row["pos"], row["pos"], row["n"])
    # Groups split by a cut-off: defaulters among their first `need` keys.
    split = {m: v for m, v in partial.items() if 0 < v[1] < v[4]}
    inside = {}
    if split:
        scores = sorted(set(v[0] for v in split.values()))
        tied = valid.where(F.col("p").isin(scores)).withColumn("one", F.lit(1))
        ranked = cumulative_sums(tied, key, ["one", "y"], ["p"], tiebreak=[key])
        wanted = F.array(*[F.struct(F.lit(v[0]).alias("p"), F.lit(v[1]).alias("need"))
                           for v in split.values()])
        picked = ranked.select(
            "p",
            "cum_one",
            "cum_y",
            F.explode(
                F.filter(wanted, lambda w: (w["p"] == F.col("p")) & (w["need"] == F.col("cum_one")))
            ).alias("w"),
        ).collect()
        for row in picked:
            inside[(row["p"], row["cum_one"])] = row["cum_y"]
    out = []
    for k in cutoffs:
        m = cut[k]
        if m == 0:
            bad = 0
        else:
            score, need, pos_above, pos_group, n_group = partial[m]
            if need >= n_group:
                bad = pos_above + pos_group
            else:
                bad = pos_above + inside[(score, need)]
        rate = bad / total_pos if total_pos > 0 else None
        precision = bad / m if m > 0 else None
        out.append((int(k), int(m), int(bad), rate, precision))
    spark = scored.sparkSession
    return spark.createDataFrame(
        out,
        "top_pct int, n_customers bigint, bad_captured bigint, "
        "bad_capture_rate double, precision_in_top double",
    )


def approx_roc_auc(
    scored: DataFrame, max_error: float = 0.002, y: str = "y", p: str = "p"
) -> DataFrame:
    """ROC AUC from score cells, ``n, n_pos, auc``, within ``max_error`` of the exact value.

    Approximate quantiles cut the scores into cells, and each quantile value is a cell of
    its own, however many rows share it. Every cell between two of them then holds at most
    a share ``max_error`` of the rows. Pairs inside a cell count one half, so the error is
    at most half the sum over cells of (share of defaulters * share of others), which is
    below the largest share of rows in such a cell. The cell table does not grow with the data.
    """
    pp = F.col(p).cast("double")
    valid = _valid(scored, y, p).select(F.col(y).alias("y"), pp.alias("p"))
    steps = math.ceil(2 / max_error)
    # Two neighbouring quantiles are each off by at most a tenth of a step.
    cuts = valid.agg(
        F.percentile_approx("p", [i / steps for i in range(steps + 1)], 10 * steps)
    ).first()[0]
    values = {v for v in cuts or [0.0] if math.isfinite(v)}
    edges = sorted({-math.inf, math.inf, *values, *[math.nextafter(v, math.inf) for v in values]})
    cells = Bucketizer(splits=edges, inputCol="p", outputCol="cell", handleInvalid="keep")
    return ranking_metrics(cells.transform(valid), (), "y", "cell").select("n", "n_pos", "auc")
