"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit a naive Bayes classifier over
hashed three-byte sequences decides whether a text's language has the bit set, and the
language whose codeword agrees best with all decisions, weighted by their certainty,
is chosen. A few wrong classifiers do not change the result.

Training is one pass that adds up sequence counts per language over all labelled
documents; only that small table reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import map_texts, read_table

BUCKETS = 1 << 13
UNDETERMINED = "und"
# Sequences beyond this many add no certainty, so a long text is judged by its average.
EVIDENCE = 60
# Texts whose best language scores lower are flagged as ambiguous.
AMBIGUOUS_SCORE = 0.6
# Bytes handled at a time; a longer text is taken in pieces.
PIECE_BYTES = 1 << 18
MAX_BITS = 15

# Letters are lower-cased, bytes of non-ASCII characters stay, everything else is a space.
_LETTERS = np.frombuffer(
    bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()), np.uint8
).astype(np.uint32)
_SPACES = (32 * 0x9E3779B1 + 32 * 0x85EBCA77 + 32 * 0xC2B2AE3D & 0xFFFFFFFF) >> 19


def codewords(languages: int) -> np.ndarray:
    """Codewords (languages x bits, -1 or 1) that differ in as many bits as possible.

    Up to five languages get every distinct two-way split of them. More get a seeded
    draw, the best of many by the smallest difference between two codewords.
    """
    if languages <= 5:
        splits = [s for s in product((-1, 1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits or [(1,)], np.int8).T
    rng = np.random.default_rng(languages)
    bits = max(MAX_BITS, 4 * int(np.ceil(np.log2(languages))))
    draws = (rng.choice(np.array([-1, 1], np.int8), (languages, bits)) for _ in range(500))

    def worst(code: np.ndarray) -> int:
        agreement = code.astype(int) @ code.T - 2 * bits * np.eye(languages, dtype=int)
        return -agreement.max() if (abs(code.sum(0)) < languages).all() else -bits

    return max(draws, key=worst)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x (buckets + 1): log odds of each sequence, the last unused

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        sums = np.zeros((len(self.weights), len(texts)))
        counts = np.zeros(len(texts))
        for first, starts, grams in sequences(texts):
            rows = slice(first, first + len(starts))
            for bit, weights in enumerate(self.weights):
                sums[bit, rows] += np.add.reduceat(weights[grams], starts)
            counts[rows] += np.add.reduceat((grams < BUCKETS).astype(np.float32), starts)
        odds = sums / np.maximum(counts, 1) * np.minimum(counts, EVIDENCE)
        loss = np.logaddexp(0, -self.code[:, :, None] * odds[None]).sum(axis=1)
        chance = np.exp(loss.min(axis=0) - loss)
        return (chance / chance.sum(axis=0)).T


def sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed three-byte sequences of consecutive texts, piece by piece.

    Yields (number of the first text, start of each text in the piece, hashes). Positions
    where no sequence of letters starts hold ``BUCKETS``. A text may span pieces.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    ends = (offsets[1:] - offsets[0]).astype(np.int64)
    for low in range(0, size, PIECE_BYTES):
        high = min(low + PIECE_BYTES, size)
        codes = _LETTERS[data[low : high + 2]]
        codes = np.concatenate([codes, np.full(high - low + 2 - len(codes), 32, np.uint32)])
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
        grams = (mixed + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
        grams[(codes[:-2] == 32) & (codes[1:-1] == 32)] = BUCKETS
        first = int(np.searchsorted(ends, low, "right"))
        last = int(np.searchsorted(ends, high, "left"))
        inner = ends[first:last]
        for back in (1, 2):  # sequences that would run into the next text
            cut = inner - back - low
            grams[cut[cut >= 0]] = BUCKETS
        starts = np.concatenate([[0], inner - low])
        # Empty texts share their start with the next one and have nothing to add.
        keep = np.concatenate([np.diff(starts) > 0, [True]])
        if keep.all():
            yield first, starts, grams
        else:
            for number, start, end in zip(np.flatnonzero(keep), starts[keep], [*starts[keep][1:], len(grams)]):
                yield first + int(number), np.array([0]), grams[start:end]


def train_language_model(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learn from all documents that have a text and a language."""
    labelled = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            for first, starts, grams in sequences(texts):
                for number, start, end in zip(range(len(starts)), starts, [*starts[1:], len(grams)]):
                    total = totals.setdefault(langs[first + number], np.zeros(BUCKETS + 1, np.int64))
                    total += np.bincount(grams[start:end], minlength=BUCKETS + 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total[:BUCKETS])
            arrays = [pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "bucket", "n"])

    counts = (
        labelled.select(lang_col, text_col)
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.ones((max(1, len(languages)), BUCKETS))
    for number, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[number, own["bucket"].to_numpy()] += own["n"].to_numpy()
    shares = table / table.sum(axis=1, keepdims=True)
    code = codewords(max(1, len(languages)))
    weights = np.zeros((code.shape[1], BUCKETS + 1), np.float32)
    for bit, side in enumerate(code.T):
        if (side == 1).any() and (side == -1).any():
            yes, no = shares[side == 1].mean(axis=0), shares[side == -1].mean(axis=0)
            weights[bit, :BUCKETS] = np.log(yes / no)
    return LanguageModel(languages, code, weights)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``documents`` (all columns, or those in ``keep``) with ``lang_pred``, ``score`` and
    ``ambiguous``.

    ``score`` is the probability of the predicted language; ``ambiguous`` marks texts for
    which no language is clearly ahead. A NULL text, a text without letters, and any text
    if the model knows no language is ``und`` with score 0. Input columns of the three
    names are replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        chances = model.scores(texts)
        best = chances.argmax(axis=1)
        names = pa.array(model.languages or [UNDETERMINED])
        return [names.take(pa.array(best)), pa.array(chances[np.arange(len(best)), best])]

    keep = [c for c in keep or documents.columns if c not in ("lang_pred", "score", "ambiguous")]
    lettered = F.coalesce(documents[f"`{text_col}`"].rlike(r"\p{L}"), F.lit(False))
    known = F.col("__lettered") & F.lit(bool(model.languages))
    found = map_texts(
        documents.withColumn("__lettered", lettered), text_col,
        "lang_pred string, score double", compute, [*keep, "__lettered"],
    )
    return found.select(
        *[f"`{c}`" for c in keep],
        F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (~known | (F.col("score") < AMBIGUOUS_SCORE)).alias("ambiguous"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(documents.where(~held_out))
    return identify_language(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
