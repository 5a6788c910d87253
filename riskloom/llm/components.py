"""Connected components of a link table, by repeated contraction on Spark.

Each round every node points to the smallest node in its neighbourhood, in an order
drawn afresh per round, and links are redrawn between the nodes pointed to. Links
inside a contracted group vanish, so a group of any shape shrinks geometrically. A
node with a very large number of links is one aggregate with partial sums per task;
neighbours are never gathered in a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per linked node.

    ``links`` has two columns of the same integer type, ``a`` and ``b``. Nodes have
    equal ``component`` (one of the group's nodes) exactly if links connect them.
    Rows with a NULL end are ignored; no links give no rows.
    """
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        pointers = materialize(_pointers(links, len(rounds)), "pointers")
        rounds.append(pointers)
        to_a = pointers.select(F.col("node").alias("a"), F.col("target").alias("new_a"))
        to_b = pointers.select(F.col("node").alias("b"), F.col("target").alias("new_b"))
        moved = (
            links.join(to_a, "a")
            .join(to_b, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        )
        links = materialize(moved.distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    resolved = rounds[-1].withColumnRenamed("target", "component")
    for pointers in reversed(rounds[:-1]):
        later = resolved.withColumnRenamed("node", "target")
        resolved = pointers.join(later, "target", "left").select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return resolved


def _pointers(links: DataFrame, turn: int) -> DataFrame:
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
        F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("other")),
    )
    order = F.struct(F.xxhash64("other", F.lit(turn)).alias("rank"), "other")
    return (
        links.select(F.inline(ends)).groupBy("node").agg(F.min(order).alias("first"))
        .select("node", F.col("first.other").alias("target"))
    )
