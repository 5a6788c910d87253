"""Running totals and exact order statistics without a single-partition sort.

``Window.orderBy(x)`` with no partition sends every row to one task. Instead
the rows are cut into range buckets that are monotone in the sort key, using
approximate quantiles as boundaries (they affect balance, never the answer):

1. each row gets its bucket by binary search over boundaries that all groups
   share, so a bucket of one group never holds more rows than a bucket of all;
2. per (group, bucket) totals give each bucket's offset, a running sum over a
   table of at most ``buckets`` rows per group;
3. the offsets are joined back on group and bucket and a running sum inside each bucket, a window
   partitioned by (group, bucket), finishes the job in parallel.

Callers should aggregate to distinct keys first (one row per score, say), so
a value shared by a third of all rows is one row here, not a hot bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stored

# Bucket sizing: about this many rows per bucket, within these limits.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 4096
QUANTILE_ACCURACY = 1000


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL (a NULL group is a group)."""
    cols = list(cols)
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns]
    )
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])


def _boundaries(d: DataFrame, key: str, buckets: int | None, rows_per_bucket: int) -> list[float]:
    """Inner bucket boundaries: approximate quantiles of ``key``.

    One job counts the rows and finds the few boundaries that suffice for most tables; only a
    large table takes a second one for more."""

    def ask(wanted: int) -> tuple[int, list[float]]:
        fractions = [i / wanted for i in range(1, wanted)] or [0.5]
        accuracy = max(QUANTILE_ACCURACY, 20 * wanted)
        row = d.agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx(key, fractions, accuracy).alias("q")
        ).first()
        return row["n"], row["q"] or []

    rows, quantiles = ask(buckets or MIN_BUCKETS)
    wanted = min(-(-rows // rows_per_bucket), MAX_BUCKETS)
    if not buckets and wanted > MIN_BUCKETS:
        _, quantiles = ask(wanted)
    # Bucketizer wants an inner boundary; without rows any will do.
    return sorted(set(quantiles) - {float("-inf"), float("inf")}) or [0.0]


def cumulative_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    buckets: int | None = None,
    prefix: str = "cum_",
    total_prefix: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds ``{prefix}{c}``: the running sum of ``c`` within each group, in
    ``order_col`` order (descending if asked), up to and including the row.

    Without ``tiebreak`` rows with equal keys are peers and share one total
    (their sum is included). With ``tiebreak`` columns the order is strict and
    each row gets its own total.

    ``total_prefix`` also adds ``{total_prefix}{c}``, the sum over the group.
    The bucket count follows the data (about ``rows_per_bucket`` rows per
    bucket) unless given.
    """
    groups = list(group_cols)
    k = "__ord_key"
    key = F.col(order_col).cast("double")
    d = df.withColumn(k, -key if descending else key)
    splits = [float("-inf"), *_boundaries(d, k, buckets, rows_per_bucket), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=k, outputCol="__bucket", handleInvalid="keep")
    d = bucketizer.transform(d)
    totals = d.groupBy(*groups, "__bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summed = sum_cols if total_prefix else []
    offsets = totals.select(
        *groups,
        "__bucket",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
        *[F.sum(c).over(Window.partitionBy(*groups)).alias(f"{total_prefix}{c}") for c in summed],
    )
    d = join_on(d, offsets, groups + ["__bucket"], "left")
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    order += [F.col(t).asc() for t in tiebreak]
    inside = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    if tiebreak:
        inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        inside = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = d.select(
        *df.columns,
        *[(F.col(f"__off_{c}") + F.sum(c).over(inside)).alias(f"{prefix}{c}") for c in sum_cols],
        *[f"{total_prefix}{c}" for c in summed],
    )
    return out


def ranked_values(df: DataFrame, col: str, rank: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their place in ascending order, from 0.

    Values are sorted by ranges in parallel; only the number of values per range reaches
    the driver."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    placed = stored(
        values.repartitionByRange(col).sortWithinPartitions(col).withColumn("__place", F.monotonically_increasing_id()),
        "ranked",
    )
    part, row = F.shiftright("__place", 33), F.col("__place").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for found in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append(f"WHEN {found['part']} THEN {before}L")
        before += found["count"]
    if not offsets:
        return placed.select(col, F.lit(0).cast("long").alias(rank))
    start = F.expr(f"CASE shiftright(__place, 33) {' '.join(offsets)} END")
    return placed.select(col, (start + row).alias(rank))


def value_counts(df: DataFrame, col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their row counts ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*group_cols, col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles by linear interpolation at position ``f * (N - 1)`` of
    the sorted non-NULL values, as pandas, NumPy and DuckDB's
    ``quantile_cont`` define them.

    Only the values at the needed ranks (two per probability) reach the
    driver.
    """
    counts = value_counts(df, col)
    cum = cumulative_sums(counts, col, ["n"])
    total = cum.agg(F.sum("n").alias("N")).first()["N"] or 0
    if total == 0:
        return [None for _ in probs]
    wanted = {}
    ranks = set()
    for f in probs:
        pos = f * (total - 1)
        lo = int(pos // 1)
        lo = min(max(lo, 0), total - 1)
        hi = min(lo + 1, total - 1)
        wanted[f] = (lo, hi, pos - lo)
        ranks.update((lo, hi))
    rank_arr = F.array(*[F.lit(r) for r in sorted(ranks)])
    hits = cum.select(
        col,
        F.explode(
            F.filter(rank_arr, lambda r: (r >= F.col("cum_n") - F.col("n")) & (r < F.col("cum_n")))
        ).alias("rank"),
    ).collect()
    at = {row["rank"]: row[col] for row in hits}
    out = []
    for f in probs:
        lo, hi, frac = wanted[f]
        a, b = float(at[lo]), float(at[hi])
        out.append(a + (b - a) * frac if frac else a)
    return out
