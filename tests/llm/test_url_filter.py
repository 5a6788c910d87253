"""Address rules against plain Python, and the address model on made-up labelled addresses."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/fr/": "block"}
URLS = [
    "https://Blog.Example.NET/en/1?x=1", "http://example.net", "http://example.net/", "http://badexample.com/de/1",
    "http://example.com/de/", "http://example.com/DE/", "http://a.org/fr/x#/de/", "http://b.a.org/fr/", "http://org/fr/",
    "x://h.net/?://a.org/fr/", "mailto:me", "", None, "http://", "//a.net/", "http://ÄB.net/é", "http://a.net?q=/x", "http://a\n.net/\nb",
    "http://example.com/de/" + "long/" * 20_000,
]


def expected(url):
    _, cut, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    if not cut:
        host = path = ""
    fits = [
        r for r in RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])
    ]
    return host, path, max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up addresses: unwanted ones sell pills or bets."""
    rng = np.random.default_rng(0)
    names = {0: ["river", "news", "city", "lamp", "garden", "wiki"], 1: ["pills", "bets", "casino", "spam"]}
    rows = []
    for n in range(1200):
        label = int(n % 3 == 0)
        first, second = rng.choice(names[label]), rng.choice(names[label] + names[0])
        rows.append((f"https://{first}-{second}.example.org/{n}", label))
    return spark.createDataFrame(rows, "url string, unwanted int")


def test_rules_match_plain_python(spark, labelled):
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string")
    model = url_filter.train_url_model(labelled)
    judged = url_filter.judge_urls(pages, model, RULES, keep=["page_id", "url", "host"])
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    for row in judged.collect():
        assert (row.host, row.path, row.rule) == expected(row.url)
        assert row.verdict == RULES.get(row.rule, "allow")
    assert url_filter.judge_urls(pages.limit(0), model, RULES).isEmpty()
    assert url_filter.judge_urls(pages, model, {}).where("rule IS NOT NULL").isEmpty()


def test_model_on_new_addresses(spark, labelled):
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = url_filter.train_url_model(labelled.where(~held_out))
    scored = model.score(labelled.where(held_out), "url", "score").collect()
    assert np.mean([(r.score > 0.5) == r.unwanted for r in scored]) > 0.97
    nothing = url_filter.train_url_model(labelled.limit(0))
    assert nothing.score(labelled, "url", "score").where("score > 0.5").isEmpty()


def test_expression_equals_the_trees(labelled):
    model = url_filter.train_url_model(labelled)
    measured = url_filter.with_features(labelled, "url", model.suffixes, model.usual)
    rows = measured.select("__f", "url", url_filter.trees_expression(model.trees, F.col("__f")).alias("odds")).limit(200).collect()
    assert np.allclose(model.trees.margins(np.array([r[0] for r in rows])), [r.odds for r in rows])
    for features, url, _ in rows:
        host = url.split("/")[2]
        shares = [n / len(host) for n in Counter(host).values()]
        assert features[url_filter.FEATURES.index("host_entropy")] == pytest.approx(-sum(s * math.log2(s) for s in shares))


def test_plan_stays_in_the_jvm(labelled):
    model = url_filter.train_url_model(labelled)
    plan = url_filter.judge_urls(labelled, model, RULES, keep=["url"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
