"""Statistics of a text that tell prose from noise, and bounded samples of labelled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import map_texts

REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [
    "word_length", "symbol_share", "dup_line_share", "repeat_word_share", "distinct_word_share",
    "upper_share", "digit_share", "punctuation_share", "bar_share", "line_words",
]
STATISTICS = COUNTS + SHARES
COLUMNS = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_SYMBOLS = _bytes("#*$%&|<>")
_SPACES = _bytes(" \t\n\v\f\r")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
_DIGITS = _bytes("0123456789")
_PUNCTUATION = _bytes("!\"'()+,-./:;=?@[]\\^_`{}~")
# One odd multiplier per place in a window, to tell windows apart by a 64-bit sum.
_PLACES = np.random.default_rng(5).integers(1 << 62, 1 << 63, REPEAT_WINDOW, np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur more than once in the text."""
    last = len(words) - REPEAT_WINDOW + 1
    if last < 2:
        return 0
    numbers = {word: n for n, word in enumerate(dict.fromkeys(words), 1)}
    ids = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    windows = np.zeros(last, np.uint64)
    for place, factor in enumerate(_PLACES):
        mixed = ids[place : place + last] * factor
        windows += mixed ^ (mixed >> np.uint64(29))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int8)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:last] += starts
    edges[REPEAT_WINDOW:] -= starts
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_statistics(text: bytes | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a UTF-8 text; all zero for NULL or no words."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * len(STATISTICS)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    # Continuation bytes of UTF-8 start no character.
    characters = int(histogram.sum() - histogram[0x80:0xC0].sum() - histogram[_SPACES].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    symbols = int(histogram[_SYMBOLS].sum())
    upper = histogram[_UPPER].sum()
    return (
        len(words), characters, symbols, duplicates, repeated,
        characters / len(words), symbols / characters, duplicates / len(lines),
        repeated / len(words), len(set(words)) / len(words),
        upper / max(1, upper + histogram[_LOWER].sum()), histogram[_DIGITS].sum() / characters,
        histogram[_PUNCTUATION].sum() / characters, histogram[ord("|")] / len(words),
        len(words) / len(lines),
    )


def with_statistics(documents: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the statistics of every text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        table = np.array([text_statistics(text.as_py()) for text in texts]).reshape(-1, len(STATISTICS))
        return [
            pa.array(table[:, n].astype(np.int64) if name in COUNTS else table[:, n])
            for n, name in enumerate(STATISTICS)
        ]

    return map_texts(documents, text_col, COLUMNS, compute, keep)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id"
) -> DataFrame:
    """Up to ``rows`` documents that have a label, chosen by a hash of their id, with the
    label as ``__label``. Of rows with the same id one is taken.

    The sample of ids is small by construction and so is broadcast; texts stay in place.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = (
        known.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id", "__label").limit(rows).dropDuplicates(["__id"])
    )
    found = documents.join(F.broadcast(chosen), documents[id_col] == chosen["__id"])
    columns = [F.col(f"`{c}`") for c in documents.columns]
    row = F.struct(*columns, "__label")
    return found.groupBy("__id").agg(F.min_by(row, F.xxhash64(*columns)).alias("row")).select("row.*")
