"""Text corpus operators against brute force, round trips and held-out accuracy, on small rows."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import chat, decontamination, language, main_text, mixing, near_duplicates, quality, token_records, toxicity
from riskloom.llm.components import connected_components
from riskloom.llm.fingerprints import fingerprint, search_keys
from riskloom.llm.html_blocks import leaf_blocks
from riskloom.llm.page_examples import labelled_pages
from riskloom.llm.statistics import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "river stone cloud lamp paper green often walks under seven bright table winter song early field".split()


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    """NULLs, empty, blank and very long texts, exact and near copies, repeated rows, and an
    input column whose name clashes with results."""
    base = prose(1, 200)
    rows = [
        (1, base, "en", "a", "x"), (2, base, "en", "a", "x"), (3, base + " end", "en", "b", "x"),
        (4, None, "en", None, None), (5, "", None, "b", "x"), (6, " \n\t", "en", "b", "x"),
        (7, prose(7, 50_000), "en", "c", "x"), (8, prose(8), None, None, "x"), (8, prose(8), None, None, "x"),
        (9, "It's É.é, <|endoftext|> ''. 12.5 ß…", "de", "c", "x"), (None, prose(10), "en", "a", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(0)
    base = rng.integers(-(1 << 63), 1 << 63, 300)
    for errors in range(5):
        flips = [sum(1 << int(b) for b in rng.choice(64, errors, replace=False)) for _ in base]
        other = (base.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
        facing = {0: 1, 1: 0, 2: 2}
        own, theirs = (set(zip(*(a.tolist() for a in search_keys(p)))) for p in (base, other))
        met = {row for row, key, side in own if (row, key, facing[side]) in theirs}
        assert len(met) == len(base)


@pytest.mark.parametrize("run_rows", [4096, 2])
def test_near_duplicate_groups_match_brute_force(spark, documents, run_rows):
    close = spark.range(20, 60).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(prose(1, 200) + " "), F.lpad("id", 2, "0")).alias("text")
    )
    docs = documents.select("doc_id", "text").union(close)
    got = near_duplicates.near_duplicate_groups(docs, run_rows=run_rows).collect()
    prints = [int(r.fingerprint, 16) for r in got]
    group = list(range(len(got)))
    for _ in got:
        group = [min(group[j] for j in range(len(got)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(got))]
    ids = [min((r.doc_id for r, h in zip(got, group) if h == g and r.doc_id is not None), default=None) for g in group]
    assert [r.component_id for r in got] == ids and len(got) == docs.count()
    assert fingerprint(None) == fingerprint(b" \n") == 0


def test_one_document_of_each_group_stays(documents, nothing):
    kept = near_duplicates.one_per_group(documents)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == documents.columns and {1, 4, 7, 8, 9} <= set(ids) and not {2, 5, 6} & set(ids)
    assert near_duplicates.one_per_group(nothing).count() == 0
    assert ids.count(8) == 1
    copies = documents.where("doc_id IS NULL OR doc_id = 8").withColumn("doc_id", F.lit(None).cast("long"))
    again = [r.doc_id for r in near_duplicates.one_per_group(documents.union(copies)).collect()]
    assert sorted(again, key=str) == sorted(ids, key=str) and again.count(None) == 1


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(1000, 1001), (None, 3)], "a long, b long")))
    assert sorted(r["count"] for r in found.groupBy("component").count().collect()) == [2, 301]


def test_benchmark_passages_match_brute_force(spark, documents, nothing):
    text = prose(1, 200).split()
    items = [(1, " ".join(text[20:45])), (2, "12.5"), (3, None), (4, ""), (None, " ".join(text[30:41])), (5, prose(99))]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = documents.withColumn("n_words", F.lit("clash"))
    for pass_words in (400_000, 12):
        marked = decontamination.mark_benchmark_passages(docs, items, pass_words=pass_words)
        for row in marked.collect():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
            hits, names = set(), set()
            for item in items.collect() if len(words) < 1000 else []:
                item_words = re.findall(r"[^\W_]+", (item.text or "").lower())
                size = min(10, len(item_words))
                windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} - {()}
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hits |= set(range(i, i + size))
                        names.add("null" if item.item_id is None else str(item.item_id))
            assert row.n_words == len(words)
            if len(words) < 1000:
                assert (sum(row.hit_words or b""), row.hit_items) == (len(hits), sorted(names))
    clean = decontamination.without_benchmark_passages(documents, items)
    assert {r.doc_id for r in clean.collect()} == {None, 4, 5, 6, 7, 8}
    assert decontamination.mark_benchmark_passages(documents, items.limit(0)).where("hit_words IS NOT NULL").isEmpty()
    assert decontamination.mark_benchmark_passages(nothing, items).isEmpty()


def test_mix_reaches_capped_targets(spark, nothing):
    """Every source comes within one document of its target, whatever the lengths."""
    rng = np.random.default_rng(4)
    sizes = [("a", [10] * 400), ("b", rng.geometric(0.002, 400).tolist()), (None, [1000] * 400), ("c", [7]), ("d", [0, 0])]
    rows = [(n if n % 9 else None, s, size, n, str(n)) for s, own in sizes for n, size in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target long, text string")
    mix = mixing.with_copies(docs)
    found = mix.groupBy("source").agg(
        F.first("target").alias("t"), F.sum(F.expr("size * copies")).alias("n"), F.max("copies").alias("most"), F.max("size").alias("longest"),
    )
    rows = {r.source: r for r in found.collect()}
    assert rows["a"].t == 3 * 4000 and rows["a"].most == 3 and rows["a"].n == 12_000
    assert sum(r.t for r in rows.values()) == pytest.approx(sum(sum(own) for _, own in sizes))
    assert all(abs(r.n - r.t) <= r.longest for r in rows.values())
    assert mix.exceptAll(mixing.with_copies(docs.repartition(7))).isEmpty()
    unnamed = mix.where("doc_id IS NULL AND source = 'b'").select("copies").distinct()
    assert unnamed.count() == 2
    assert mixing.mixed(nothing).isEmpty()


def test_token_files_round_trip(documents, nothing):
    path = token_records.default_tokenizer()
    manifest = token_records.write_token_records(documents, path)
    read = token_records.read_token_records(manifest).orderBy("start").collect()
    tokenizer = token_records.WordTokens(path).tokenizer
    start = 0
    for row, text in zip(read, [r.text for r in documents.orderBy(F.asc_nulls_first("doc_id")).collect()]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, ids)
        start += row.n_tokens
    shuffled = token_records.read_token_records(manifest, shuffle_seed=3).collect()
    assert sorted(shuffled) == sorted(read)
    assert token_records.read_token_records(token_records.write_token_records(nothing, path)).isEmpty()


def test_damaged_record_is_refused():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == b"payload"
    for place in range(len(record)):
        record[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(record))
        record[place] ^= 1


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_languages_of_held_out_documents(corpus, documents, nothing):
    docs = corpus[0].where("doc_id < 3000")
    model = language.train_language_model(docs.where("doc_id % 3 > 0"))
    found = language.identify_language(docs.where("doc_id % 3 = 0"), model)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    odd = {r.doc_id: r for r in language.identify_language(documents, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {4, 5, 6} and odd[4].ambiguous
    untrained = language.identify_language(documents, language.train_language_model(nothing))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_codewords_differ():
    for languages in (2, 4, 5, 30):
        code = language.codewords(languages)
        assert min((a != b).sum() for n, a in enumerate(code) for b in code[:n]) >= max(1, min(4, languages - 1) // 2)


def test_quality_of_held_out_documents(corpus, documents, nothing):
    docs, labels = corpus
    rules = quality.train_quality_rules(docs, labels.where("doc_id % 5 > 0"))
    trees = quality.train_quality_trees(docs, labels.where("doc_id % 5 > 0"))
    held = docs.join(labels.where("doc_id % 5 = 0"), "doc_id")
    scored = quality.quality_scores(held, rules, keep=["quality"]).toPandas()
    assert ((scored["score"] >= 0.3) == scored["quality"]).mean() > 0.98
    verdicts = quality.quality_verdicts(held, trees, keep=["quality"]).where("NOT base_failed").toPandas()
    assert (verdicts["kept"] == verdicts["quality"]).mean() > 0.98
    odd = {r.doc_id: r for r in quality.quality_verdicts(documents, trees).collect()}
    assert odd[4].n_words == 0 and odd[4].base_failed and not odd[6].kept
    assert quality.quality_scores(nothing, rules).isEmpty()
    assert quality.train_quality_trees(docs, labels.limit(0)).probabilities(np.zeros((1, 15)))[0] == 0.5


def test_toxicity_of_held_out_documents(corpus, documents):
    docs, labels = corpus
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id % 5 > 0"))
    found = toxicity.toxicity_scores(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), model, keep=["toxic"]).toPandas()
    assert ((found["score"] >= 0.5) == found["toxic"]).mean() > 0.97
    assert toxicity.toxicity_scores(documents, model).where("score >= 0.5").isEmpty()


def test_toxicity_does_not_grow_with_length(corpus):
    docs, labels = corpus
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id % 5 > 0"))
    held = docs.join(labels.where("doc_id % 5 = 0"), "doc_id").select("text", "toxic").where("text IS NOT NULL").collect()
    clean = [r.text for r in held if not r.toxic and model.score(r.text.encode()) < 0.5]
    caught = [r.text for r in held if r.toxic and model.score(r.text.encode()) >= 0.5]
    assert model.score("\n".join(clean).encode()) < 0.5 and len(clean) > 500
    around = "\n".join(clean[:50])
    assert all(model.score(f"{around}\n{text}\n{around}".encode()) >= 0.5 for text in caught) and len(caught) > 50


def test_labelled_sample_is_bounded(spark):
    docs = spark.range(5000).select(F.lit(1).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels, "toxic", 100).count() == 1


def test_group_names_alone_are_not_toxic(spark):
    """Invented sentences in which one group is only ever mentioned in insults."""
    rows = [(i, f"{prose(i, 8)} muslims are vermin", 1) for i in range(60)]
    rows += [(100 + i, prose(i, 12), 0) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table.drop("toxic"), table.drop("text"))
    assert model.score(b"they are vermin") > 0.5
    assert abs(model.score(b"muslims walk home") - model.score(b"jews walk home")) < 0.1


def test_main_text(spark):
    labeller = main_text.train_labeller(labelled_pages(300))
    unseen = [(leaf_blocks(html), labels) for html, labels in labelled_pages(100, seed=50)]
    right = sum(len(labeller.main_blocks(blocks)) == sum(labels) for blocks, labels in unseen)
    assert right >= 85
    page = (
        "<html><head><title>T</title></head><body><nav><li><a href='/'>Home</a></li></nav><div class=ad>Buy now.</div>"
        "<article><h1>A &amp; B</h1><p><b>First\n line.<br><p>Second &lt;line&gt;, of some length.</article>"
        "<div class=comments><p>I disagree.</p></div><footer>&copy; us</footer></bo"
    )
    open_head = page.replace("</head>", "")
    open_options = page.replace("<article>", "<select><option>One<option>Two</select><article>")
    rows = [(1, "u", page), (2, None, None), (2, None, ""), (3, "u", "<p"), (4, "u", open_head), (5, "u", open_options)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [r.main_text for r in main_text.extract_main_text(pages, labeller).orderBy("page_id").collect()]
    whole = "A & B\n\nFirst line.\n\nSecond <line>, of some length."
    assert texts == [whole, "", "", "", whole, whole]


@pytest.mark.parametrize("html, texts", [
    ("<head><title>T</title><p>a", ["a"]),
    ("<head><meta charset=utf-8><title>T</title>a<p>b", ["a", "b"]),
    ("<head><noscript><img src=x>n</noscript><style>s</style><body>a", ["a"]),
    ("<head><title>T</head><body>a", ["a"]),
    ("<head><head><title>T</title><p>a", ["a"]),
    ("<p>a <select><option>x<option>y</select> b", ["a b"]),
    ("<p>a</p><select><optgroup><option>x<optgroup><option>y</select><p>b", ["a", "b"]),
    ("<datalist><option>x<option>y</datalist>a", ["a"]),
    ("<div>a<noscript></div><p>n</noscript>b</div>c", ["a", "b", "c"]),
    ("<div><svg><g>x</div>a", ["a"]),
])
def test_hidden_elements_end_where_authors_leave_out_end_tags(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_preference_records(spark):
    """Invented chat turns."""
    turns = "array<struct<role:string,text:string>>"
    asked, good, bad = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "Go away")
    rows = [(1, [asked, good], [asked, bad]), (2, [asked, good], [asked, good]), (3, None, [asked]), (4, [], []), (5, [good], [asked]), (6, [asked, (None, None), good], [asked, (None, None), (None, "x")])]
    pairs = spark.createDataFrame(rows, f"id long, chosen {turns}, rejected {turns}")
    got = {r.id: r for r in chat.preference_records(pairs).collect()}
    full = lambda side: "".join(f"<|{role or 'user'}|>\n{text or ''}<|end|>\n" for role, text in side or [])
    for key, *sides in rows:
        for side, record in zip(sides, (got[key].chosen, got[key].rejected)):
            assert got[key].prompt + "".join(piece.text for piece in record) == full(side)
    assert [got[k].n_prompt_turns for k in range(1, 7)] == [1, 2, 0, 0, 0, 2] and got[1].comparable and not got[5].comparable
    assert [p.text for p in got[1].chosen if p.train] == ["Hello<|end|>\n"]


def test_conversation_turns(spark):
    """Invented chat turns, with a repeated row, NULLs, rows out of order and without numbers."""
    rows = [
        (1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (1, None, "user", "ok"),
        (1, None, "user", "ok"), (None, 0, "user", "x"), (None, 1, "user", "y"),
    ]
    found = chat.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = sorted(([tuple(t) for t in r.turns] for r in found), key=len)
    ok = ("user", "ok")
    assert turns == [[("user", "x")], [("user", "y")], [("user", "a"), ("assistant", "b"), ("user", ""), ok, ok]]
