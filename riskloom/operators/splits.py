"""Seeded, label-balanced splits and class weights.

Membership is a deterministic function of the seed and the ids: rows are
ordered within each label by ``xxhash64(seed, id)`` (ties by id), so the result
does not depend on row order or partitioning, and no step sorts all rows in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordered import join_on


# Rows are ranked inside buckets of equal leading hash bits, which are even by nature.
BUCKET_BITS = 12


def _ranked(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """0-based rank of each row within its label in hash order.

    A bucket's offset comes from a table of one count per label and bucket, and no step
    gathers the rows of a whole label.
    """
    hashed = df.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("__h"))
    hashed = hashed.withColumn("__bucket", F.shiftright("__h", 64 - BUCKET_BITS))
    sizes = hashed.groupBy(label, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inside = Window.partitionBy(label, "__bucket").orderBy("__h", key)
    placed = hashed.withColumn("__in", F.row_number().over(inside) - 1)
    return join_on(placed, offsets, [label, "__bucket"]).select(
        key, label, (F.col("__in") + F.col("__off")).alias("__rank")
    )


def stratified_folds(
    df: DataFrame, k: int = 5, seed: int = 42, key: str = "sk_id_curr", label: str = "label"
) -> DataFrame:
    """``key, label, fold``: within each label, fold sizes differ by at most one."""
    ranked = _ranked(df, key, label, seed)
    return ranked.select(
        key, F.col(label).cast("int").alias(label), (F.col("__rank") % k).cast("int").alias("fold")
    )


def holdout_quotas(label_counts: dict, share: float) -> dict:
    """Validation rows per label: ``ceil(share * N)`` in total, each label
    within one row of ``share`` times its count (largest remainders get the
    extra rows). Exact rational arithmetic, no float rounding."""
    s = Fraction(str(share))
    total = sum(label_counts.values())
    target = -((-s * total).numerator // (-s * total).denominator) if total else 0
    exact = {lab: s * n for lab, n in label_counts.items()}
    quotas = {lab: int(v.numerator // v.denominator) for lab, v in exact.items()}
    rest = target - sum(quotas.values())
    order = sorted(exact, key=lambda lab: (-(exact[lab] - quotas[lab]), str(lab)))
    for lab in order[:rest]:
        quotas[lab] += 1
    return quotas


def stratified_holdout(
    df: DataFrame,
    share: float = 0.15,
    seed: int = 42,
    key: str = "sk_id_curr",
    label: str = "label",
) -> DataFrame:
    """``key, label, part``: 'valid' for the first quota of each label in hash
    order, 'train' for the rest."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, share)
    ranked = _ranked(df, key, label, seed)
    quota = None
    for lab, q in quotas.items():
        cond = F.col(label).isNull() if lab is None else F.col(label) == F.lit(lab)
        quota = F.when(cond, F.lit(q)) if quota is None else quota.when(cond, F.lit(q))
    quota = quota if quota is not None else F.lit(0)
    return ranked.select(
        key,
        F.col(label).cast("int").alias(label),
        F.when(F.col("__rank") < quota, F.lit("valid")).otherwise(F.lit("train")).alias("part"),
    )


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, weight``: weight 1 for label 0 and ``n_neg / max(n_pos, 1)``
    for label 1, so defaults weigh as much in total as repayments."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n_neg"), F.count_if(F.col(label) == 1).alias("n_pos")
    )
    pos_weight = F.col("n_neg").cast("double") / F.greatest(F.col("n_pos"), F.lit(1)).cast("double")
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("label"), F.col("n_neg").alias("n"),
                         F.lit(1.0).alias("weight")),
                F.struct(F.lit(1).alias("label"), F.col("n_pos").alias("n"),
                         pos_weight.alias("weight")),
            )
        )
    ).select(F.col("label").cast("int"), F.col("n").cast("bigint"), F.col("weight").cast("double"))
