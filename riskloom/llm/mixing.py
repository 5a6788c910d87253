"""Mix the sources of a corpus to target weights by repeating or thinning documents.

The words of each source are added up, a repetition rate is derived from its target,
and each document is taken ``floor(rate)`` times plus once more with a probability equal
to the fraction that is left, drawn from a hash of its id so that reruns agree. Documents
differ much in length, so the draws below which a document is taken once more end where the
words of the source, and not its documents, are divided by that fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize, read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 42
# Draws are cut into cells, those into finer ones and so on, down to single draws.
CELLS = 1 << 12
LEVELS = 3
DRAWS = CELLS**LEVELS
_ROW_BITS = 33  # low bits of monotonically_increasing_id(): the row's place in its partition


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    documents: DataFrame,
    source_col: str,
    size_col: str,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row ``(source, source_size, target)`` per source, a NULL source included.

    Sources in code point order (NULL last) get the ``weights`` in turn and share the
    total size by them. No target exceeds ``max_repeats`` times its source's size; what
    is cut off goes to the others by weight.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(size_col), F.lit(0)).cast("long").alias("source_size")
    )
    ordered = sizes.repartitionByRange(F.asc_nulls_last("source")).sortWithinPartitions(
        F.asc_nulls_last("source")
    )
    placed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "sources")
    # Ranks from the row counts of the sorted partitions: one number per partition.
    part = F.shiftright("place", _ROW_BITS)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    if not offsets:
        return placed.select("source", "source_size", F.lit(0.0).alias("target"))
    rank = F.element_at(F.create_map(*offsets), part) + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    weighted = placed.select(
        "source", "source_size", weight.alias("weight"),
        (F.col("source_size") * max_repeats).alias("most"),
    )
    share = F.col("weight") * F.lit(_share_per_weight(weighted))
    return weighted.select("source", "source_size", F.least(share, F.col("most")).alias("target"))


def _share_per_weight(weighted: DataFrame) -> float:
    """Size per unit of weight at which all targets, cut at ``most``, add up to the total."""
    total, weights = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = total / weights, 0
    while True:
        over = F.col("weight") * F.lit(level) > F.col("most")
        now_full, fixed, open_weight = weighted.agg(
            F.count_if(over),
            F.coalesce(F.sum(F.when(over, F.col("most"))), F.lit(0)),
            F.sum(F.when(~over, F.col("weight"))),
        ).first()
        if now_full == full or not open_weight:
            return level
        level, full = (total - fixed) / open_weight, now_full


def with_copies(
    documents: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    size_col: str = "size",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``copies``, how often to take each.

    The words taken of a source differ from its target by less than its longest document. A
    document without words counts nothing; a source of such documents has target 0 and
    is left out. Rows with equal ids get equal draws; rows without an id are drawn by all
    their values. An empty table stays empty. Input columns of the three new names are replaced.
    """
    documents = documents.drop("source_size", "target", "copies")
    named = F.xxhash64(id_col, F.lit(seed))
    unnamed = F.xxhash64(*[f"`{c}`" for c in documents.columns], F.lit(seed))
    # Draws are whole numbers below DRAWS.
    draw = F.pmod(F.when(F.col(id_col).isNull(), unnamed).otherwise(named), F.lit(DRAWS))
    targets = source_targets(documents, source_col, size_col, weights, max_repeats)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = materialize(targets.withColumn("__times", F.floor(rate)), "targets")
    drawn = documents.select(F.col(source_col).alias("source"), F.col(size_col).alias("size"), draw.alias("draw"))
    limits = materialize(_draw_limits(materialize(drawn.where("size > 0"), "draws"), targets), "limits")
    limits = limits.withColumnRenamed("source", "__source")
    copies = F.col("__times") + (draw < F.col("__limit")).cast("int")
    return (
        documents.join(limits, F.col(source_col).eqNullSafe(F.col("__source")))
        .withColumn("copies", F.least(copies, F.lit(max_repeats)).cast("int"))
        .drop("__source", "__times", "__limit")
    )


def _draw_limits(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``__limit``: documents with a lower draw are taken once more.

    Words are added up per cell of draws, first coarse ones, then the fine ones of the
    coarse cell in which the limit lies, so no task needs a source's documents in order.
    """
    found = targets.withColumns({
        "__limit": F.lit(0).cast("long"), "__left": F.col("target") - F.col("__times") * F.col("source_size"),
    })
    width = DRAWS
    for _ in range(LEVELS):
        finer = width // CELLS
        inside = (F.col("draw") >= F.col("__limit")) & (F.col("draw") < F.col("__limit") + width)
        cells = (
            drawn.join(found.select(F.col("source").alias("__of"), "__limit"), F.col("source").eqNullSafe(F.col("__of")))
            .where(inside).groupBy("source", F.floor((F.col("draw") - F.col("__limit")) / finer).alias("cell"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))  # CELLS rows at most
        row = F.struct("cell", "upto", "words")
        joined = cells.withColumn("upto", upto).join(
            found.select(F.col("source").alias("__of"), "__left"), F.col("source").eqNullSafe(F.col("__of"))
        )
        # The first cell that reaches past what is left to take; none if all cells are taken.
        crossing = joined.groupBy(F.col("source").alias("__of")).agg(
            F.min(F.when(F.col("upto") > F.col("__left"), row)).alias("at"), F.max("upto").alias("all")
        )
        cell = F.coalesce(F.col("at.cell"), F.when(F.col("all").isNull(), 0).otherwise(CELLS))
        before = F.coalesce(F.col("at.upto") - F.col("at.words"), F.col("all"), F.lit(0))
        found = materialize(
            found.join(crossing, F.col("source").eqNullSafe(F.col("__of")), "left").select(
                *targets.columns, (F.col("__limit") + cell * finer).alias("__limit"),
                (F.col("__left") - before).alias("__left"), F.coalesce("at.words", F.lit(0)).alias("__next"),
            ), "cells",
        )
        width = finer
    # The last cell holds one document, or copies of one: take it if that comes nearer.
    nearer = 2 * F.col("__left") > F.col("__next")
    limit = F.col("__limit") + F.when(nearer & (F.col("__next") > 0), width).otherwise(0)
    return found.select(*targets.columns, limit.alias("__limit"))


def mixed(documents: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every document as often as its source's rate asks, same columns."""
    sized = documents.withColumn("__size", word_count(F.col(text_col)))
    taken = with_copies(sized, size_col="__size", **options)
    repeated = taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select(*[f"`{c}`" for c in documents.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    documents = read_table(spark, tables_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(materialize(sizes, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
