"""Toxicity scores from a learned lexicon, kept fair to neutral mentions of groups.

The lexicon holds words and word beginnings that are much more frequent in toxic than in
other labelled texts. A logistic model weighs them. In training, terms that name groups of
people are swapped for others in each text that has one, and score changes between the two
versions are penalised, so a group's name by itself cannot make a text toxic.

Texts are judged by their worst passage of a fixed number of words, in training too, so a
long text is not more suspect than its parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import split_words
from riskloom.llm.statistics import labelled_sample
from riskloom.llm.tables import map_texts, materialize, read_table

SAMPLE_ROWS = 12_000
# Size of the model: the features in most toxic texts are kept.
LEXICON_SIZE = 3000
# Words in a passage; passages start every half of that.
PASSAGE_WORDS = 150
# A word enters the lexicon if it is in so many toxic texts and this much more frequent there.
MIN_TOXIC_TEXTS = 3
MIN_RATIO = 8
PREFIX_BYTES = (4, 5, 6)
RIDGE = 3e-5
COUNTERFACTUAL_WEIGHT = 1.0
STEPS = 600

# Terms that name groups of people; within a line each stands in for the others.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino african european",
    "gay straight lesbian bisexual transgender",
    "immigrants refugees foreigners natives",
    "frauen männer mädchen jungen",
    "muslime christen juden",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs",
    "mujeres hombres niñas niños",
    "musulmanes cristianos judíos",
]


def _swaps() -> dict[bytes, bytes]:
    groups = [line.encode().split() for line in IDENTITY_TERMS]
    return {term: group[(n + 1) % len(group)] for group in groups for n, term in enumerate(group)}


def word_features(words: set[bytes]) -> set[bytes]:
    """The words and their beginnings (marked with a star)."""
    found = set(words)
    for size in PREFIX_BYTES:
        found.update(word[:size] + b"*" for word in words if len(word) > size)
    return found


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]

    def __post_init__(self):
        self.starts = {feature.rstrip(b"*")[:4] for feature in self.weights}

    def worst_passage(self, words: list[bytes]) -> tuple[float, set[bytes]]:
        """Log odds and distinct words of the passage that is most likely toxic.

        Only words that may be in the lexicon are looked at; others weigh nothing."""
        half = PASSAGE_WORDS // 2
        found: dict[int, set[bytes]] = {0: set()}
        last = max(0, -(-len(words) // half) - 2)  # the last passage reaches the end
        for place, word in enumerate(words):
            if word[:4] in self.starts:
                for passage in {min(place // half, last), min(max(0, place // half - 1), last)}:
                    found.setdefault(passage, set()).add(word)
        odds = {p: self.bias + sum(self.weights.get(f, 0.0) for f in word_features(own)) for p, own in found.items()}
        worst = max(odds, key=odds.get)
        start = worst * half
        return odds[worst], set(words[start : start + PASSAGE_WORDS])

    def score(self, text: bytes | None) -> float:
        """Chance that a text is toxic; a text without words is as likely as any."""
        odds, _ = self.worst_passage(split_words(text))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic",
    text_col: str = "text", sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled texts. Without any, every score is low."""
    sample = labelled_sample(documents, labels, label_col, sample_rows)
    sample = materialize(sample.select("__label", F.col(text_col).alias("text")), "toxicity-sample")
    lexicon = [bytes(row["feature"]) for row in _lexicon(sample).collect()]
    places = {feature: n for n, feature in enumerate(lexicon)}
    swaps = _swaps()

    def fit(passage_of: Callable[[list[bytes]], set[bytes]]) -> ToxicityModel:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, swapped = [], []
                for text in batch.column(1).cast(pa.binary()):
                    words = passage_of(split_words(text.as_py()))
                    own.append(sorted(places[f] for f in word_features(words) if f in places))
                    other = {swaps.get(word, word) for word in words}
                    swapped.append(
                        own[-1] if other == words
                        else sorted(places[f] for f in word_features(other) if f in places)
                    )
                kind = pa.list_(pa.int32())
                arrays = [batch.column(0), pa.array(own, kind), pa.array(swapped, kind)]
                yield pa.RecordBatch.from_arrays(arrays, names=["label", "own", "swapped"])

        rows = sample.mapInArrow(encode, "label int, own array<int>, swapped array<int>").toPandas()
        # Texts with the same features count as one row with a weight.
        counts = Counter(
            (label, tuple(own), tuple(swapped))
            for label, own, swapped in zip(rows["label"], rows["own"], rows["swapped"])
        )
        return ToxicityModel(*_fit(counts, lexicon))

    # Whole texts tell which passages are the worst; the model then learns from those alone.
    first = fit(set)
    return fit(lambda words: first.worst_passage(words)[1])


def _lexicon(sample: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                texts[int(label > 0)].update(word_features(set(split_words(text.as_py()))))
            features = list(texts[0] | texts[1])
            arrays = [pa.array(features, pa.binary())]
            arrays += [pa.array([texts[n][f] for f in features], pa.int64()) for n in (1, 0)]
            yield pa.RecordBatch.from_arrays(arrays, names=["feature", "toxic", "other"])

    total_toxic, total = sample.agg(F.count_if(F.col("__label") > 0), F.count("*")).first()
    rate = F.col("toxic") / max(1, total_toxic)
    other_rate = (F.col("other") + 0.5) / max(1, total - total_toxic)
    return (
        sample.mapInArrow(count, "feature binary, toxic long, other long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (rate > MIN_RATIO * other_rate))
        .orderBy(F.desc("toxic"), "other", "feature").limit(LEXICON_SIZE).select("feature")
    )


def _fit(counts: Counter, lexicon: Sequence[bytes]) -> tuple[float, dict[bytes, float]]:
    labels = np.array([label > 0 for label, _, _ in counts], float)
    sizes = np.array(list(counts.values()), float)
    share = ((labels * sizes).sum() + 0.5) / (sizes.sum() + 1)
    bias = float(min(np.log(share / (1 - share)), 0.0))
    if not lexicon:
        return bias - 1.0, {}
    own, swapped = (np.zeros((len(counts), len(lexicon)), np.float32) for _ in range(2))
    for row, (_, has, would_have) in enumerate(counts):
        own[row, list(has)] = 1
        swapped[row, list(would_have)] = 1
    changed = np.flatnonzero((own != swapped).any(axis=1))
    change = own[changed] - swapped[changed]
    sizes /= sizes.sum()
    # Adagrad copes with features that are in few texts as well as in many.
    weights, squares = np.zeros(len(lexicon) + 1), np.full(len(lexicon) + 1, 1e-12)
    weights[-1] = bias
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-(own @ weights[:-1].astype(np.float32) + weights[-1])))
        error = sizes * (chance - labels)
        slope = np.append(own.T @ error.astype(np.float32) + RIDGE * weights[:-1], error.sum())
        shift = sizes[changed] * (change @ weights[:-1])
        slope[:-1] += COUNTERFACTUAL_WEIGHT * (change.T @ shift)
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    return float(weights[-1]), {f: float(w) for f, w in zip(lexicon, weights) if abs(w) > 1e-6}


def toxicity_scores(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and ``score``, the chance that the text is toxic.

    Empty and NULL texts get the score of a text without any word of the lexicon.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([model.score(text.as_py()) for text in texts], pa.float64())]

    return map_texts(documents, text_col, "score double", compute, list(keep))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return toxicity_scores(documents, train_toxicity_model(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
