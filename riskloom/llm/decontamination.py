"""Find and remove documents that contain passages of benchmark items.

Every run of ``window_words`` consecutive words of an item is a pattern, and all
patterns are searched at once by the method of Wu and Manber, with words in the place
of characters. A table gives, for the two words under the end of the window, how far
the window can move without missing a pattern; most of a text is skipped that way.
Where it cannot move, the same two words select the few patterns that end with them,
and direct comparison decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize, read_table

WINDOW_WORDS = 10
# Benchmark words searched for in one pass over the documents. It bounds the memory of
# the driver and of each task; larger benchmarks take more passes.
PASS_WORDS = 400_000

# ASCII letters are lower-cased and every other ASCII character but digits separates
# words; all other characters belong to words.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else ord(" ") for b in bytes(range(256)).lower()
)

Item = tuple[str | None, list[bytes]]


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for NULL."""
    return text.translate(_WORD_BYTES).split() if text else []


class PatternSearch:
    """Wu-Manber tables for the windows of a set of items, one set of tables per length."""

    def __init__(self, items: Iterable[Item], window_words: int):
        windows: dict[int, dict[tuple[bytes, ...], set]] = {}
        for name, words in items:
            size = min(window_words, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                pattern = tuple(words[start : start + size])
                windows.setdefault(size, {}).setdefault(pattern, set()).add(name)
        self.tables = [self._tables(size, found) for size, found in sorted(windows.items())]

    @staticmethod
    def _tables(size: int, patterns: dict[tuple[bytes, ...], set]) -> tuple:
        block = min(2, size)
        shifts: dict[tuple[bytes, ...], int] = {}
        buckets: dict[tuple[bytes, ...], dict] = {}
        for pattern, names in patterns.items():
            for end in range(block, size + 1):
                key = pattern[end - block : end]
                shifts[key] = min(shifts.get(key, size), size - end)
            buckets.setdefault(pattern[-block:], {})[pattern] = names
        return size, block, shifts, buckets

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(first word, word after the last, item names) of every pattern found."""
        for size, block, shifts, buckets in self.tables:
            furthest = size - block + 1
            end = size
            while end <= len(words):
                key = tuple(words[end - block : end])
                shift = shifts.get(key, furthest)
                if shift:
                    end += shift
                    continue
                names = buckets[key].get(tuple(words[end - size : end]))
                if names:
                    yield end - size, end, names
                end += 1


def mark_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_words: int = PASS_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """``documents`` (all columns, or those in ``keep``) with three more:

    * ``n_words``: number of words in the text;
    * ``hit_words``: NULL, or one byte per word, 1 inside a benchmark passage;
    * ``hit_items``: ids (as strings) of the items with a passage in the text, sorted.

    A passage is a run of ``window_words`` words of an item, or the whole item if it has
    fewer. NULL and empty texts, and items without words, have no passages. A NULL item
    id counts as the text ``null``. Repeated rows are marked alike. Input columns of
    these three names are replaced.
    """
    added = ["n_words", "hit_words", "hit_items"]
    keep = [c for c in keep or documents.columns if c not in added]
    marked = documents.select(
        *[documents[f"`{c}`"] for c in keep],
        documents[f"`{text_col}`"].alias("__text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("binary").alias("hit_words"),
        F.array().cast("array<string>").alias("hit_items"),
    )
    items = benchmark.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("null")), F.col(item_text_col)
    )
    passes = 0
    for block in _item_blocks(items, window_words, pass_words):
        if passes:
            marked = materialize(marked, "marked")
        marked = _search(marked, block, window_words)
        passes += 1
    if not passes:
        marked = _search(marked, [], window_words)
    return marked.drop("__text")


def _item_blocks(items: DataFrame, window_words: int, pass_words: int) -> Iterator[list[Item]]:
    """Items in blocks of about ``pass_words`` words, streamed through the driver. A longer
    item is cut into pieces that overlap, so no window is lost."""
    block: list[Item] = []
    room = pass_words
    for name, text in items.toLocalIterator():
        words = split_words(text.encode() if text else None)
        start = 0
        while start < len(words):
            piece = words[start : start + max(room, window_words)]
            block.append((name, piece))
            room -= len(piece)
            if start + len(piece) >= len(words):
                break
            start += len(piece) - window_words + 1
            yield block
            block, room = [], pass_words
        if room <= 0:
            yield block
            block, room = [], pass_words
    if block:
        yield block


def _search(marked: DataFrame, items: list[Item], window_words: int) -> DataFrame:
    width = len(marked.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = PatternSearch(items, window_words)
        for batch in batches:
            texts, _, hits, names = batch.columns[width - 4 :]
            counts, marks, found = [], hits.to_pylist(), names.to_pylist()
            for row, text in enumerate(texts.cast(pa.binary())):
                words = split_words(text.as_py())
                counts.append(len(words))
                hit = None
                for start, end, items_here in patterns.occurrences(words):
                    if hit is None:
                        hit, seen = bytearray(marks[row] or bytes(len(words))), set(found[row])
                    hit[start:end] = b"\1" * (end - start)
                    seen |= items_here
                if hit is not None:
                    marks[row], found[row] = bytes(hit), sorted(seen)
            arrays = [
                *batch.columns[: width - 3],
                pa.array(counts, pa.int64()),
                pa.array(marks, pa.binary()),
                pa.array(found, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return marked.mapInArrow(run, marked.schema)


def without_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The documents in which no passage of a benchmark item occurs."""
    marked = mark_benchmark_passages(documents, benchmark, **options)
    return marked.where("hit_words IS NULL").select(*[f"`{c}`" for c in documents.columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items."""
    documents = read_table(spark, tables_dir, "documents")
    benchmark = read_table(spark, tables_dir, "benchmark")
    marked = mark_benchmark_passages(documents, benchmark, keep=["doc_id"])
    n_hit = F.length(F.regexp_replace(F.hex("hit_words"), "00", "")) / 2
    return marked.select(
        "doc_id",
        "n_words",
        F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )
