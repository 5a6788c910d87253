"""Near-duplicate documents by SimHash fingerprints linked through Golay-code keys.

Every text gets a fingerprint (:mod:`riskloom.llm.fingerprints`). Distinct
fingerprints emit search keys; those that share a key are compared and linked when
they differ in few enough bits, and linked fingerprints form groups. Exact copies
share a fingerprint, so they take no part in the search however many there are.

Comparison happens inside runs of equal keys of a sorted partition. A run only yields
the links of a spanning forest, never all its pairs. Runs beyond ``run_rows`` are set
aside and compared block by block over many tasks, so no key is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.fingerprints import MAX_DISTANCE, fingerprint, search_keys
from riskloom.llm.tables import map_texts, materialize, read_table

RUN_ROWS = 4096
# Rows gathered from Arrow batches before they are compared together.
COMPARE_ROWS = 1 << 17
# Runs up to this size are compared together with shifted arrays, longer ones alone.
SHORT_RUN = 32


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents belong together if a chain of fingerprints connects them in which
    neighbours differ in at most ``max_distance`` (up to four) bits;
    ``component_id`` is the smallest id of the group. Texts without words, empty and
    NULL ones have fingerprint zero and are linked like any other. Repeated rows stay
    repeated. A NULL id never becomes a ``component_id`` unless the whole group has no
    id. An empty table gives no rows; other columns are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    prints = materialize(fingerprints(documents, id_col, text_col, shingle_words), "prints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    components = connected_components(
        fingerprint_links(distinct.select("fingerprint"), max_distance, run_rows)
    )
    placed = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        id_col,
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_per_group(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows that share this id one stays, and a row without an id only if its whole group
    has none. Rows are numbered in a written table, so that each can be told from its copies.
    """
    numbered = materialize(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    groups = near_duplicate_groups(numbered.withColumn("__place", place), "__place", **options)
    first = groups.where(F.col("__place.row") == F.col("component_id.row")).select("__place.row")
    return numbered.join(first, numbered["__row"] == first["row"], "left_semi").drop("__row")


def fingerprints(
    documents: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    """The id and the signed 64-bit ``fingerprint`` of every document."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return [pa.array(found, pa.int64(), size=len(texts))]

    return map_texts(documents, text_col, "fingerprint long", compute, [id_col])


def fingerprint_links(distinct: DataFrame, max_distance: int, run_rows: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance``."""
    keys = distinct.mapInArrow(_emit_keys, "key long, side byte, fingerprint long")
    found = materialize(_compare(keys, max_distance, run_rows), "fingerprint-links")
    links = found.where("key IS NULL").select("a", "b")
    large = found.where("key IS NOT NULL").select("key", "side", F.col("a").alias("fingerprint"))
    if large.isEmpty():
        return links
    cells = _compare(_split_runs(large, run_rows), max_distance, None)
    return links.union(cells.select("a", "b"))


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys, sides = search_keys(prints)
        arrays = [pa.array(keys), pa.array(sides), pa.array(prints[rows])]
        yield pa.RecordBatch.from_arrays(arrays, names=["key", "side", "fingerprint"])


def _split_runs(large: DataFrame, run_rows: int) -> DataFrame:
    """Deal the rows of each large key to cells that together hold every pair once.

    With ``n`` blocks per key, a row of the first side goes to the ``n`` cells of its
    block's row, and one of the second side to those of its column. Rows of a key that
    matches itself take both sides.
    """
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") / run_rows).cast("int").alias("blocks"))
    sided = large.withColumn(
        "side", F.explode(F.when(F.col("side") == 2, F.array(F.lit(0), F.lit(1)))
                          .otherwise(F.array(F.col("side").cast("int"))))
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        sided.join(blocks, "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    first = F.col("side") == 0
    return dealt.select(
        F.xxhash64(
            "key",
            F.when(first, F.col("block")).otherwise(F.col("other")),
            F.when(first, F.col("other")).otherwise(F.col("block")),
        ).alias("key"),
        F.col("side").cast("byte").alias("side"),
        "fingerprint",
    )


def _compare(keys: DataFrame, max_distance: int, run_rows: int | None) -> DataFrame:
    """Links found inside runs of equal keys, as rows with NULL ``key``.

    Rows of runs longer than ``run_rows`` come back unchanged, with their key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, side, prints), too_long in _whole_runs(batches, run_rows):
            if too_long:
                yield _batch(key, side, prints, None)
            else:
                yield _batch(None, None, *run_links(key, side, prints, max_distance))

    dealt = keys.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(run, "key long, side byte, a long, b long")


def _batch(key, side, a, b) -> pa.RecordBatch:
    column = lambda values, kind: pa.nulls(len(a), kind) if values is None else pa.array(values, kind)
    arrays = [column(key, pa.int64()), column(side, pa.int8()), pa.array(a), column(b, pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, names=["key", "side", "a", "b"])


def _run_sizes(key: np.ndarray) -> np.ndarray:
    """For each row of a sorted array, the number of rows with its value."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    lengths = np.diff(np.r_[starts, len(key)])
    return np.repeat(lengths, lengths)


def _whole_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int | None
) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Arrays of sorted rows that never cut a run of one key, each with False; runs
    longer than ``run_rows`` come in pieces of their own, each with True."""
    too_long = None

    def cut(arrays: list[np.ndarray], ended: bool) -> Iterator[tuple[list[np.ndarray], bool]]:
        """Yields what is complete; the rows of the last, open run are returned."""
        nonlocal too_long
        more = np.searchsorted(arrays[0], too_long, "right") if too_long is not None else 0
        if more:
            yield [a[:more] for a in arrays], True
            arrays = [a[more:] for a in arrays]
        if run_rows is not None:
            sizes = _run_sizes(arrays[0])
            if len(sizes) and sizes.max() > run_rows:
                too_long = arrays[0][-1] if sizes[-1] > run_rows else None
                yield [a[sizes > run_rows] for a in arrays], True
                arrays = [a[sizes <= run_rows] for a in arrays]
        last = len(arrays[0])
        if last and not ended:
            last = np.searchsorted(arrays[0], arrays[0][-1])
        if last:
            yield [a[:last] for a in arrays], False
        return [a[last:] for a in arrays]

    held: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows += batch.num_rows
        if rows >= COMPARE_ROWS:
            rest = yield from cut([np.concatenate(parts) for parts in zip(*held)], False)
            held, rows = [rest], 0
    if held:
        yield from cut([np.concatenate(parts) for parts in zip(*held)], True)


def run_links(
    key: np.ndarray, side: np.ndarray, prints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of equal key, on matching sides, within
    ``max_distance`` bits of each other. Rows are sorted by key."""
    bits = prints.view(np.uint64)
    sizes = _run_sizes(key)

    def near(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        facing = (side[i] != side[j]) | (side[i] == 2)
        close = facing & (np.bitwise_count(bits[i] ^ bits[j]) <= max_distance)
        return prints[i[close]], prints[j[close]]

    found = [(prints[:0], prints[:0])]
    left = np.flatnonzero((sizes > 1) & (sizes <= SHORT_RUN))
    for shift in range(1, SHORT_RUN):
        left = left[left + shift < len(key)]
        left = left[key[left] == key[left + shift]]
        found.append(near(left, left + shift))
    for start in np.flatnonzero((sizes > SHORT_RUN) & np.r_[True, key[1:] != key[:-1]][: len(key)]):
        members = np.arange(start, start + sizes[start])
        pairs = [near(np.full(len(members) - n, m), members[n:]) for n, m in enumerate(members, 1)]
        found.append(spanning_links(*map(np.concatenate, zip(*pairs))))
    return spanning_links(*map(np.concatenate, zip(*found)))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the given ones do: each node to its group's first."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    start, end = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        lower = np.minimum(label[start], label[end])
        new = label.copy()
        np.minimum.at(new, start, lower)
        np.minimum.at(new, end, lower)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four bits apart."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
