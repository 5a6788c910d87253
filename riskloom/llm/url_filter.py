"""Which web pages to take, judged by their addresses alone.

A list of host and path rules decides first. Addresses that no rule fits are judged by
gradient-boosted trees on lexical features: lengths, depth, shares of digits, entropy of the
host name, number of parameters, and how often labelled addresses whose host shares a suffix
or another name part were unwanted. Trees and suffix statistics become column expressions,
so Spark judges addresses without leaving the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.trees import Trees, fit_trees

ALLOW, BLOCK = "allow", "block"
# Labelled addresses to learn from; more are thinned out by a hash.
SAMPLE_ROWS = 20_000
# A suffix needs this many labelled addresses to have a share of its own.
MIN_SUFFIX_ROWS = 5
FEATURES = [
    "url_chars", "host_chars", "host_labels", "host_hyphens", "longest_name", "depth",
    "digit_share", "host_entropy", "parameters", "suffix_worst", "suffix_mean",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for NULL or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, n), F.lit("")) for n in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of some rules like ``example.org/en/`` that fits; NULL if none does.

    A rule fits its host and all hosts below it, where the path starts with the rule's.
    Of equally long rules the one with the longer host counts. Each rule is a part of the
    expression, so this is for lists of some hundreds.
    """
    fitting = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), -r.index("/"), r)):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_parts(host: Column) -> Column:
    """Suffixes and names that a host is put together from: ``free-win.example.org`` gives
    ``free``, ``win``, ``example`` and ``org``."""
    return F.filter(F.split(host, r"[.\-]"), lambda name: name != "")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.greatest(F.length(text), F.lit(1))

    def term(character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character))) / length
        return -share * F.log2(share)

    characters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return _total(F.transform(characters, term))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def with_features(addresses: DataFrame, url_col: str, suffixes: dict[str, float], usual: float) -> DataFrame:
    """``addresses`` with a column ``__f`` of the ``FEATURES``.

    ``suffixes`` has the share of unwanted addresses for known parts of hosts; others get
    the ``usual`` one. NULL counts as an empty address.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    known = F.from_json(F.lit(json.dumps(suffixes)), "map<string,double>")
    host, path = F.col("__host"), F.col("__path")
    shares = F.transform(host_parts(host), lambda s: F.coalesce(F.try_element_at(known, s), F.lit(usual)))
    features = {
        "url_chars": F.length(url),
        "host_chars": F.length(host),
        "host_labels": F.size(F.split(host, r"\.")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "longest_name": F.coalesce(F.array_max(F.transform(F.split(host, r"\."), F.length)), F.lit(0)),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(url, F.lit("[?&][^&#=]+=")),
        "suffix_worst": F.coalesce(F.array_max("__shares"), F.lit(usual)),
        "suffix_mean": F.coalesce(_total(F.col("__shares")) / F.nullif(F.size("__shares"), F.lit(0)), F.lit(usual)),
    }
    own_host, own_path = host_and_path(url)
    parsed = addresses.withColumns({"__host": own_host, "__path": own_path}).withColumn("__shares", shares)
    vector = F.array(*[features[name].cast("double") for name in FEATURES])
    return parsed.withColumn("__f", vector).drop("__host", "__path", "__shares")


def trees_expression(trees: Trees, features: Column) -> Column:
    """The log odds that the trees give, as one expression over an array of features."""
    inner = trees.feature.shape[1]
    total = F.lit(trees.start)
    for feature, threshold, value in zip(trees.feature.tolist(), trees.threshold.tolist(), trees.value.tolist()):

        def below(node: int) -> Column:
            if node >= inner:
                return F.lit(value[node - inner])
            if np.isinf(threshold[node]):  # nothing is split: every row goes left
                return below(2 * node + 1)
            goes_right = F.get(features, F.lit(feature[node])) > threshold[node]
            return F.when(goes_right, below(2 * node + 2)).otherwise(below(2 * node + 1))

        total += below(0)
    return total


@dataclass
class UrlModel:
    suffixes: dict[str, float]
    usual: float
    trees: Trees

    def score(self, addresses: DataFrame, url_col: str, out: str) -> DataFrame:
        """``addresses`` with ``out``, the chance that an address is unwanted."""
        measured = with_features(addresses, url_col, self.suffixes, self.usual)
        odds = trees_expression(self.trees, F.col("__f"))
        return measured.withColumn(out, 1 / (1 + F.exp(-odds))).drop("__f")


def train_url_model(
    labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted", sample_rows: int = SAMPLE_ROWS
) -> UrlModel:
    """Learn from addresses labelled 1 (unwanted) or 0, at most ``sample_rows`` of them.

    Suffix statistics come from one half of the labelled addresses and trees from the other,
    so that trees meet suffixes they have no statistics for, as they will later. Rows without
    an address or label are left out. Without any rows every address is wanted.
    """
    known = labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(url_col).alias("url"), F.col(label_col).cast("int").alias("label")
    )
    order = F.xxhash64("url", "label")
    sample = known.orderBy(order).limit(sample_rows).withColumn("half", order.bitwiseAND(F.lit(1)))
    host, _ = host_and_path(F.col("url"))
    counted = (
        sample.where("half = 0").select("label", F.explode(F.array_distinct(host_parts(host))).alias("suffix"))
        .groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad")).where(F.col("n") >= MIN_SUFFIX_ROWS)
    )
    total, bad = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    usual = bad / max(1, total)
    shares = {r["suffix"]: (r["bad"] + usual) / (r["n"] + 1) for r in counted.collect()}
    rows = with_features(sample.where("half = 1"), "url", shares, usual).select("__f", "label").collect()
    x = np.array([r[0] for r in rows]).reshape(-1, len(FEATURES))
    y = np.array([r[1] for r in rows], float)
    trees = fit_trees(x, y, [0] * (len(FEATURES) - 2) + [1, 1], rounds=30)
    if not total:
        trees.start = -1.0
    return UrlModel(shares, usual, trees)


def judge_urls(
    pages: DataFrame, model: UrlModel, rules: dict[str, str], url_col: str = "url", keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """The ``keep`` columns, ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``rules`` maps each rule to its verdict, ``allow`` or ``block``. Where none fits (``rule``
    is then NULL) the model blocks addresses that are more likely unwanted than not. NULL
    and addresses without ``://`` have an empty host and path, fit no rule and are judged by
    their features like others. Repeated rows get equal verdicts. A new column replaces an
    input column of the same name.
    """
    host, path = host_and_path(F.col("__url"))
    source = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{url_col}`").alias("__url"))
    judged = model.score(source, "__url", "__score").withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None))
    by_model = F.when(F.col("__score") > 0.5, BLOCK).otherwise(ALLOW)
    new = "host", "path", "rule"
    return judged.select(
        *[f"`{c}`" for c in keep if c not in (*new, "verdict")], *new, F.coalesce(by_rule, by_model).alias("verdict")
    )
