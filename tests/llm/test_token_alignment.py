"""Token alignment against comparing every pair of tokens, with the tokenizers' own ids."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm import token_alignment
from riskloom.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, Alignment, ByteLevelTokens, Side, overlaps

TEXTS = [
    "Bright rivers, 1234 lamps; it's über-green…", "a", None, "", " ", "  two  blanks \n\n and lines\t\r\n end  ",
    "<|endoftext|> <s> </s> <0x41>", "日本語 \U0001f600 \u00a0\u3000 é", "mark \u2581 inside", "Bright rivers again",
    "Bright rivers again", "the the the", "x\x00\x01y", "wide " * 30_000,
]


@pytest.fixture(scope="module")
def alignment():
    folder = os.environ["TOKENIZER_DIR"]
    return Alignment(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n if n else None, text, "clash") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string")


def tokens(alignment, text):
    """Ids and end offsets on both sides, from the libraries that the files belong to."""
    level = Tokenizer.from_file(alignment.paths[0])
    level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.paths[1])
    sides = []
    for ids, contents in (
        (level.encode(" " + text, add_special_tokens=False).ids, ByteLevelTokens(alignment.paths[0]).bytes),
        (pieces.encode(text), None),
    ):
        if contents is None:
            names = [pieces.id_to_piece(i) for i in ids]
            parts = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, names)]
        else:
            parts = [contents[i] for i in ids]
        if b"".join(parts) != (" " + text).encode():
            return None
        sides.append((ids, np.cumsum([len(p) for p in parts]).tolist()))
    return sides


def test_alignment_matches_brute_force(alignment, documents):
    aligned = alignment.align(documents, keep=["doc_id", "text", "groups"])
    assert aligned.columns.count("groups") == 1
    rows = aligned.collect()
    links, groups = [], []
    for text in TEXTS:
        sides = tokens(alignment, text) if text else None
        linked, parts = [], []
        if sides:
            (a, a_end), (b, b_end) = sides
            ends_b = {end: n for n, end in enumerate(b_end)}
            from_a = from_b = 0
            for n, end in enumerate(a_end):
                if end in ends_b:
                    m = ends_b[end]
                    linked.append((a[n], b[m]))
                    parts.append(f"{','.join(map(str, a[from_a : n + 1]))}|{','.join(map(str, b[from_b : m + 1]))}")
                    from_a, from_b = n + 1, m + 1
        links.append(linked)
        groups.append(";".join(parts))
    assert [r.groups for r in rows] == groups
    assert [(r.n_groups, r.n_links) for r in rows] == [(len(x), len(x)) for x in links]
    assert not groups[TEXTS.index("mark \u2581 inside")] and groups[0]

    counts = Counter(pair for linked in links for pair in linked)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    support = alignment.link_support(aligned, ["text"]).collect()
    assert [(r.n_best, r.count_sum) for r in support] == [
        (sum(counts[p] == highest[p[1]] for p in linked), sum(counts[p] for p in linked)) for linked in links
    ]


def test_all_overlaps_are_found_once(alignment):
    """Random cuts of two texts on both sides."""
    rng = np.random.default_rng(1)
    a_words, b_words = alignment._vocabularies()
    by_size = [{len(c): n for n, c in enumerate(words.bytes) if 0 < len(c) < 6} for words in (a_words, b_words)]
    for _ in range(20):
        sides = []
        for words, ids in zip((a_words, b_words), by_size):
            texts = []
            for size in (30, 17):
                cuts = np.unique([0, size, *rng.integers(1, size, 25)])
                steps = [step for whole in np.diff(cuts) for step in ([whole] if whole < 6 else [5] * (whole // 5) + [1] * (whole % 5))]
                texts.append(np.array([ids[step] for step in steps]))
            sides.append(Side(words, texts))
        a, b = sides
        starts = [side.tokens["start"].to_numpy() for side in sides]
        every = {
            (i, j) for i in range(len(a.end)) for j in range(len(b.end))
            if starts[0][i] < b.end[j] and starts[1][j] < a.end[i]
        }
        found = list(zip(*(rows.tolist() for rows in overlaps(a, b))))
        assert len(found) == len(every) and set(found) == every


def test_long_runs_of_white_space(alignment):
    words, _ = alignment._vocabularies()
    text = "a" + "\n" * 200_000 + " b"
    assert words.encode(text).tolist() == words.patient.encode(" " + text, add_special_tokens=False).ids


def test_nothing_to_align(spark, alignment):
    nothing = alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert nothing.isEmpty() and alignment.link_support(nothing, ["doc_id"]).isEmpty()


def test_registered_digest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = token_alignment.document_alignment(spark, folder).limit(20).collect()
    plain = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(len(r.groups_sha256) == (64 if plain[r.doc_id] else 0) for r in found if r.n_a)
    assert hashlib.sha256(b"").hexdigest() not in {r.groups_sha256 for r in found}
