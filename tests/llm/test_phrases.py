"""Phrase mining against counting every phrase in plain Python."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import phrases

SCHEMA = "doc_id long, text string, lang string, rank string"


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for start in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[start : start + size])] += 1
    found = {}
    frequent = {k: n for k, n in counts.items() if n >= min_count and len(k[1]) > 1}
    for (lang, words), a in frequent.items():
        longer = [n for (other, around), n in frequent.items() if other == lang and len(around) > len(words)
                  and any(around[i : i + len(words)] == words for i in range(len(around)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, l, r = min(((1_000_000 * a * a // (l * r), l, r) for l, r in cuts), key=lambda c: c[0])
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


def corpus():
    """Few words, so that phrases repeat, with marks, odd characters and uneven languages."""
    rng = np.random.default_rng(3)
    words = ["red", "Lamp", "river", "é", "\U0001f600", "\uffff", "a\x00b", "x-y", "on", "ÀB"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ?! ", "\x0b"]
    rows = []
    for n in range(120):
        picks = np.minimum(rng.geometric(0.3, 40) - 1, len(words) - 1)
        text = "".join(words[p] + marks[rng.integers(len(marks))] for p in picks)
        rows.append((n, text, ["en", "en", "de", None][n % 4], "clash"))
    return [*rows, rows[0], (None, "", "en", None), (1, None, "fr", None), (2, " . ", "fr", None), (3, "red " * 20_000, "es", "x")]


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = corpus()
    documents = spark.createDataFrame(rows, SCHEMA)
    for top, block in ((2000, 1_000_000), (7, 50)):
        monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
        monkeypatch.setattr(phrases, "COUNTED_PHRASES", block)
        found = {tuple(row) for row in phrases.mine_phrases(documents, top=top).collect()}
        assert found == expected(rows, 10, top) and len(found) > 20


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = corpus()[:60]
    documents = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(phrases, "pair_filter", lambda pairs: np.full(phrases.FILTER_BITS // 8, 255, np.uint8))
    assert {tuple(row) for row in phrases.mine_phrases(documents).collect()} == expected(rows, 10, 2000)


def test_scores_of_counts_beyond_64_bits(spark):
    rows = [(10**14, 10**14 + 1, 10**14 + 3), (7, 9, 11), (1, 10**9, 10**9)]
    table = spark.createDataFrame(rows, "a long, l long, r long").withColumn("score", phrases.cut_score("l", "r"))
    assert all(row.score == 1_000_000 * row.a**2 // (row.l * row.r) for row in table.collect())


def test_no_phrases(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    once = spark.createDataFrame([(1, "one two three", "en", "x")], SCHEMA)
    assert phrases.mine_phrases(nothing).isEmpty() and phrases.mine_phrases(once).isEmpty()
    assert phrases.mine_phrases(once.withColumn("text", F.lit(None).cast("string"))).isEmpty()
