"""Phrases whose words occur together more often than their parts suggest.

Set-oriented mining of phrases: the words of a corpus are a relation of occurrences sorted by
piece of text and position. It is reduced to frequent words, merged with itself where two
positions follow each other, and counted; only frequent pairs are extended to phrases of
three words in the same way.

The relation is stored in blocks, one row each, whose occurrences are an array: the place in
it is the position, and a zero ends a piece. Blocks name their words by number, so that
Spark joins and counts the distinct words of a block instead of every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize, read_table

MIN_COUNT = 10
TOP = 2000
SCORE_UNIT = 1_000_000
# A phrase is dropped if a longer one around it has at least this percentage of its count.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"
# Words in a block and distinct phrases counted at a time: both bound a task's memory.
BLOCK_WORDS = 1_000_000
COUNTED_PHRASES = 4_000_000
# A filter of frequent pairs that every task gets. Its size is fixed: if a corpus has too many
# pairs for it, it lets more of the others pass, which are then counted and dropped.
FILTER_BITS = 1 << 28
FILTER_SLICES = 64

_ENDS = b".,;:!?\n\v\f\r"
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_ENDS))
_ROW_BITS = 33  # low bits of monotonically_increasing_id(): the row's place in its partition
_WORD_BITS = np.int64(32)

BLOCKS = "block long, lang string, words array<string>, counts array<long>, occurrences binary"


def occurrence_blocks(documents: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """The corpus as blocks of word occurrences, each of one language.

    ``occurrences`` numbers the distinct ``words`` of the block from 1 in reading order.
    """
    rows = documents.select(
        F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")
    ).where(F.col("text").isNotNull())

    def block(number: int, lang: str, tokens: list[bytes]) -> pa.RecordBatch:
        numbers = {word: n for n, word in enumerate(dict.fromkeys([b".", *tokens]))}
        occurrences = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
        counts = np.bincount(occurrences, minlength=len(numbers))[1:]
        words = pa.array(list(numbers)[1:], pa.binary()).cast(pa.string())
        offsets = pa.array([0, len(words)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), pa.array([lang]), pa.ListArray.from_arrays(offsets, words),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())), pa.array([occurrences.tobytes()]),
        ], ["block", "lang", "words", "counts", "occurrences"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << _ROW_BITS
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                # Marks that end a piece become words of their own; only blanks are left between words.
                tokens = text.as_py().translate(_FOLDED).replace(b".", b" . ").split()
                waiting.setdefault(lang, []).extend([*tokens, b"."])
                size += len(tokens)
                if size >= BLOCK_WORDS:
                    for lang, found in waiting.items():
                        yield block(number, lang, found)
                        number += 1
                    waiting, size = {}, 0
        for lang, found in waiting.items():
            yield block(number, lang, found)
            number += 1

    return rows.mapInArrow(cut, BLOCKS)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written, with numbers from 1 without gaps in a column of this name."""
    placed = materialize(rows.withColumn("__place", F.monotonically_increasing_id()), name)
    part = F.shiftright("__place", _ROW_BITS)
    before, first = 1, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        first += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    if not first:
        return placed.withColumn(name, F.lit(0).cast("long")).drop("__place")
    number = F.element_at(F.create_map(*first), part) + F.col("__place").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn(name, number.cast("long")).drop("__place")


def frequent_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """``lang, word, f, id`` of words with at least ``min_count`` occurrences."""
    entries = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    counted = entries.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    return numbered(counted, "id")


def keep_frequent(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """The occurrences of frequent words, named by their ``id``; zeros stand for the others.

    The semi-join runs on the distinct words of each block. What comes back to a block is
    one array no longer than its list of words.
    """
    entries = blocks.select("block", "lang", F.posexplode("words").alias("place", "word"))
    found = entries.join(words, ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("found")
    )
    joined = blocks.select("block", "occurrences").join(found, "block").select("occurrences", "found.place", "found.id")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                old = np.frombuffer(batch.column(0)[row].as_py(), np.int32)
                ids = np.zeros(old.max(initial=0) + 1, np.uint32)
                ids[batch.column(1)[row].values.to_numpy() + 1] = batch.column(2)[row].values.to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([ids[old].tobytes()])], ["occurrences"])

    return joined.mapInArrow(rename, "occurrences binary")


def adjacent(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a word is followed by one in the same piece, and the pairs there:
    a merge of the sorted relation with itself."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return at, ids[at].astype(np.int64) << _WORD_BITS | ids[at + 1].astype(np.int64)


def _counted(found: Iterator[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Distinct rows of the arrays with the number of their occurrences, in bounded lots."""

    def lot(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*parts)]
        order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
        columns = [column[order] for column in columns]
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(order)))
        return pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in columns), pa.array(counts)], [*names, "n"])

    parts, size = [], 0
    for columns in found:
        parts.append(columns)
        size += len(columns[0])
        if size >= COUNTED_PHRASES:
            yield lot(parts)
            parts, size = [], 0
    if size:
        yield lot(parts)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.column(0):
            yield np.frombuffer(row.as_py(), np.uint32)


def frequent_pairs(relation: DataFrame, min_count: int) -> DataFrame:
    """``pair, a``: frequent pairs of adjacent words, as one number each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(([adjacent(ids)[1]] for ids in _occurrences(batches)), ["pair"])

    counted = relation.mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)


def _filter_bit(pairs: np.ndarray) -> np.ndarray:
    """The bit of each pair in the filter."""
    mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93) % np.uint64(FILTER_BITS)).astype(np.int64)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all ``pairs`` set, put together from slices that tasks build."""
    slice_bits = FILTER_BITS // FILTER_SLICES

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _filter_bit(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(bit // slice_bits), pa.array(bit % slice_bits)], ["slice", "bit"])

    def pack(table: pa.Table) -> pa.Table:
        part = np.zeros(slice_bits, bool)
        part[table.column("bit").to_numpy()] = True
        return pa.table({"slice": table.column("slice")[:1], "bits": [np.packbits(part, bitorder="little").tobytes()]})

    slices = (
        pairs.select("pair").mapInArrow(bits, "slice long, bit long").distinct()
        .groupBy("slice").applyInArrow(pack, "slice long, bits binary")
    )
    whole = np.zeros((FILTER_SLICES, slice_bits // 8), np.uint8)
    for row in slices.collect():
        whole[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.reshape(-1)


def frequent_triples(relation: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """``pair, third, a``: frequent phrases of three words, as their first two and the last.

    Only positions where both pairs of words pass the filter of frequent ones are extended.
    """
    known = relation.sparkSession.sparkContext.broadcast(pair_filter(pairs))

    def extended(ids: np.ndarray) -> list[np.ndarray]:
        at, pair = adjacent(ids)
        bit = _filter_bit(pair)
        kept = (known.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        at, pair = at[kept], pair[kept]
        first = np.flatnonzero(at[1:] == at[:-1] + 1)
        return [pair[first], ids[at[first] + 2].astype(np.int64)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(map(extended, _occurrences(batches)), ["pair", "third"])

    counted = relation.mapInArrow(count, "pair long, third long, n long")
    return counted.groupBy("pair", "third").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)


def cut_score(left: str, right: str) -> Column:
    """Whole part of ``SCORE_UNIT * a * a / (left * right)``, exact for counts below 10^15."""
    a, left, right = (f"CAST({name} AS DECIMAL(15,0))" for name in ("a", left, right))
    return F.expr(f"({a} * {a} * {SCORE_UNIT}BD) DIV ({left} * {right})")


def scored_phrases(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer one covers.

    ``l`` and ``r`` count the parts left and right of the cut with the lowest score; of
    equal cuts the first counts.
    """
    first, second = (
        words.select(F.col("id").alias(f"id{n}"), F.col("word").alias(f"word{n}"), F.col("f").alias(f"f{n}"), *more)
        for n, more in ((1, ["lang"]), (2, []))
    )
    low = F.lit((1 << 32) - 1)
    named = (
        pairs.withColumns({"id1": F.shiftright("pair", 32), "id2": F.col("pair").bitwiseAND(low)})
        .join(first, "id1").join(second, "id2")
        .select("pair", "a", "lang", "word1", "word2", "f1", "f2")
    )
    last = F.shiftleft(F.col("pair").bitwiseAND(low), 32).bitwiseOR(F.col("third"))
    triples = triples.withColumn("last", last)
    covers = triples.select("pair", "a").union(triples.select("last", "a")).groupBy("pair").agg(F.max("a").alias("longer"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= COVERED_PERCENT * F.col("a")
    two = named.join(covers, "pair", "left").where(~covered).select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"),
        cut_score("f1", "f2").alias("score"),
    )
    ends = named.select(F.col("pair").alias("last"), F.col("word2").alias("word3"), F.col("f2").alias("f3"), F.col("a").alias("a23"))
    starts = named.select("pair", "lang", "word1", "word2", "f1", F.col("a").alias("a12"))
    early, late = cut_score("f1", "a23"), cut_score("a12", "f3")
    three = triples.join(starts, "pair").join(ends, "last").select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
        F.when(early <= late, F.col("f1")).otherwise(F.col("a12")).alias("l"),
        F.when(early <= late, F.col("a23")).otherwise(F.col("f3")).alias("r"),
        F.least(early, late).alias("score"),
    )
    return two.union(three)


def mine_phrases(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, strongest first.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times, its
    parts ``l`` and ``r`` times, and the language has ``n`` words. Pieces end at punctuation
    and line breaks, and no phrase reaches across. NULL and empty texts have no words; a
    NULL language is ``und``. Repeated rows count each time. Equal scores are ordered by
    ``a``, then by the bytes of the phrase. Without frequent phrases the result is empty.
    """
    blocks = materialize(occurrence_blocks(documents, text_col, lang_col), "word-blocks")
    words = frequent_words(blocks, min_count)
    relation = materialize(keep_frequent(blocks, words), "word-occurrences")
    pairs = materialize(frequent_pairs(relation, min_count), "pairs")
    triples = materialize(frequent_triples(relation, pairs, min_count), "triples")
    scored = scored_phrases(words, pairs, triples)
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    # A language may hold most phrases: rank within shares of it first.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = best.where(F.col("rank") <= top).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    in_block = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = blocks.groupBy("lang").agg(F.sum(in_block).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
