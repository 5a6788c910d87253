"""Quality of texts from their statistics: boosted trees, and readable rules drawn from trees.

Both learn from a bounded sample of labelled documents. :func:`quality_verdicts` scores a
document with monotonic boosted trees; :func:`quality_scores` with a sparse set of rules
that Spark evaluates as one column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.statistics import COUNTS, STATISTICS, labelled_sample, with_statistics
from riskloom.llm.tables import read_table
from riskloom.llm.trees import Trees, fit_trees

SAMPLE_ROWS = 20_000
# More of these never makes a text better.
WORSE_WITH_MORE = {"symbol_share", "dup_line_share", "repeat_word_share", "upper_share", "bar_share"}
# Documents are kept unless the trees find them less likely good than this.
KEEP_CHANCE = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Weight of the lasso penalty of the rule ensemble and its number of optimiser steps.
LASSO = 2e-4
LASSO_STEPS = 1500

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, is greater, threshold), all of them


def _training_matrix(documents, labels, label_col, text_col, rows) -> tuple[np.ndarray, np.ndarray]:
    sample = labelled_sample(documents, labels, label_col, rows)
    table = with_statistics(sample, text_col, ["__label"]).toPandas()
    return table[STATISTICS].to_numpy(float), table["__label"].to_numpy(float)


def train_quality_trees(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality",
    text_col: str = "text", sample_rows: int = SAMPLE_ROWS,
) -> Trees:
    """Trees for the chance that a text is good, from at most ``sample_rows`` labelled ones."""
    x, y = _training_matrix(documents, labels, label_col, text_col, sample_rows)
    return fit_trees(x, y, [-1 if name in WORSE_WITH_MORE else 0 for name in STATISTICS])


def quality_verdicts(
    documents: DataFrame, trees: Trees, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, the counts of the text, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words or if over a fifth of its
    words lie in repeated five-word runs; that covers empty and NULL texts. Others are
    kept if the trees give them at least even chances. Repeated rows get equal verdicts.
    """
    measured = with_statistics(documents, text_col, list(keep))
    first = len(measured.columns) - len(STATISTICS)

    def score(batches):
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[first:]], axis=1)
            arrays = [*batch.columns[: first + len(COUNTS)], pa.array(trees.probabilities(x.astype(float)))]
            yield pa.RecordBatch.from_arrays(arrays, names=scored.names)

    scored = measured.select(*measured.columns[: first + len(COUNTS)]).schema.add("score", "double")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return (
        measured.mapInArrow(score, scored)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= KEEP_CHANCE))
    )


def tree_rules(trees: Trees) -> list[Rule]:
    """Every path from a root to a node below it, as a conjunction of conditions."""
    rules: set[Rule] = set()
    inner = trees.feature.shape[1]
    for feature, threshold in zip(trees.feature, trees.threshold):
        paths: dict[int, Rule] = {0: ()}
        for node in range(inner):
            path = paths[node]
            for child, greater in ((2 * node + 1, False), (2 * node + 2, True)):
                split = np.isfinite(threshold[node])
                step = ((int(feature[node]), greater, float(threshold[node])),) if split else ()
                paths[child] = path + step
                if step:
                    rules.add(tuple(sorted(paths[child])))
    return sorted(rules)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Which rows of the statistics ``x`` meet every condition of the rule."""
    sides = [(x[:, column] > limit) == greater for column, greater, limit in rule]
    return np.logical_and.reduce(sides)


def fit_rules(rules: list[Rule], x: np.ndarray, y: np.ndarray) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules by logistic regression with a lasso penalty.

    Accelerated proximal gradient steps; most weights end at exactly zero and are left out.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    if not rules or not 0 < y.sum() < len(y):
        return bias, {}
    design = np.stack([holds(rule, x) for rule in rules], axis=1).astype(np.float32)
    design = np.concatenate([design, np.ones((len(x), 1), np.float32)], axis=1)
    vector = np.ones(design.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        vector = design.T @ (design @ vector)
        curvature = np.linalg.norm(vector)
        vector /= curvature
    step = 4 * len(y) / curvature
    weights = np.zeros(design.shape[1])
    weights[-1] = bias
    ahead, momentum = weights, 1.0
    for _ in range(LASSO_STEPS):
        chance = 1 / (1 + np.exp(-(design @ ahead.astype(np.float32))))
        moved = ahead - step * (design.T @ (chance - y).astype(np.float32)) / len(y)
        shrunk = np.sign(moved) * np.maximum(np.abs(moved) - step * LASSO, 0)
        shrunk[-1] = moved[-1]
        later = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = shrunk + (momentum - 1) / later * (shrunk - weights)
        weights, momentum = shrunk, later
    return float(weights[-1]), {r: float(w) for r, w in zip(rules, weights) if w}


def rules_expression(bias: float, weights: dict[Rule, float]) -> Column:
    """The ensemble's probability as a Spark expression over the statistics columns."""
    total = F.lit(bias)
    for rule, weight in weights.items():
        met = F.lit(True)
        for column, greater, limit in rule:
            value = F.col(STATISTICS[column])
            met &= value > limit if greater else value <= limit
        total += F.when(met, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def train_quality_rules(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality",
    text_col: str = "text", sample_rows: int = SAMPLE_ROWS,
) -> Column:
    """The expression of a rule ensemble fitted to at most ``sample_rows`` labelled texts."""
    x, y = _training_matrix(documents, labels, label_col, text_col, sample_rows)
    trees = fit_trees(x, y, [0] * len(STATISTICS), rounds=25)
    return rules_expression(*fit_rules(tree_rules(trees), x, y))


def quality_scores(
    documents: DataFrame, chance: Column, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and ``score``, the chance that the text is good.

    Empty and NULL texts are scored by their (zero) statistics like any other.
    """
    measured = with_statistics(documents, text_col, list(keep))
    return measured.select(*[f"`{c}`" for c in keep], chance.alias("score"))


def document_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents")
    trees = train_quality_trees(documents, read_table(spark, tables_dir, "labels"))
    return quality_verdicts(documents, trees)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_scores(documents, train_quality_rules(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
