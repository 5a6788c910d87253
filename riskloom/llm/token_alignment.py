"""How the tokens of two tokenizers line up on the same texts.

Token ids of one vocabulary can be carried over to another (for distillation, or to reuse
trained embeddings) where both cut a text at the same byte. For every batch of texts each
token start looks up the token of the other side that covers it, in both directions; the
pairs found are all overlaps, and those that end together close a group and link two ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import map_texts, materialize, process_cache, read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern matcher runs out of stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")
# Bytes of text aligned at a time.
CHUNK_BYTES = 1 << 20

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


class ByteLevelTokens:
    """A byte-level vocabulary read from its JSON file."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 0xAD]
        shown = {b: chr(b) for b in plain} | {
            b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(plain)))
        }
        hidden = {character: b for b, character in shown.items()}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        # In the order of merging, which is the order of ranks.
        tokens = list(dict.fromkeys([*shown.values(), *merged]))
        in_bytes = [bytes(map(hidden.__getitem__, token)) for token in tokens]
        self.ids = np.array([model["vocab"][token] for token in tokens])
        self.size = int(self.ids.max()) + 1
        self.bytes = [b""] * self.size
        for token, content in zip(self.ids.tolist(), in_bytes):
            self.bytes[token] = content
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={content: rank for rank, content in enumerate(in_bytes)},
        )

    @cached_property
    def patient(self):
        """A slower tokenizer with the same result."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        spaced = " " + text
        if LONG_SPACE.search(spaced):
            return np.array(self.patient.encode(spaced, add_special_tokens=False).ids, np.int64)
        return self.ids[self.encoding.encode_to_numpy(spaced, disallowed_special=())]


class PieceTokens:
    """A vocabulary of pieces, which itself puts a space before a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.encoder.get_piece_size()
        self.bytes = [
            bytes([int(piece[3:-1], 16)]) if self.encoder.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in enumerate(map(self.encoder.id_to_piece, range(self.size)))
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoder.encode(text, num_threads=1), np.int64)


class Side:
    """Tokens of one tokenizer over several texts laid end to end."""

    def __init__(self, vocabulary: ByteLevelTokens | PieceTokens, ids: list[np.ndarray]):
        lengths = process_cache("token-lengths")
        if vocabulary not in lengths:
            lengths[vocabulary] = np.array(list(map(len, vocabulary.bytes)))
        self.counts = np.array(list(map(len, ids)), np.int64)
        self.ids = np.concatenate([*ids, np.zeros(0, np.int64)])
        size = lengths[vocabulary][self.ids]
        self.end = np.cumsum(size)
        self.tokens = pd.DataFrame({
            "text": np.repeat(np.arange(len(ids)), self.counts),
            "start": self.end - size,
            "token": np.arange(len(self.ids)),
        })

    def covering(self, other: Side) -> np.ndarray:
        """For each of these tokens, the token of ``other`` that covers its first byte."""
        found = pd.merge_asof(self.tokens[["text", "start"]], other.tokens, on="start", by="text")
        return found["token"].to_numpy(np.int64)


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share a byte, each once."""
    over_a, over_b = a.covering(b), b.covering(a)
    # Tokens that start together were found from the other side already.
    new = a.tokens["start"].to_numpy()[over_b] != b.tokens["start"].to_numpy()
    return (
        np.concatenate([np.arange(len(a.ids)), over_b[new]]),
        np.concatenate([over_a, np.arange(len(b.ids))[new]]),
    )


def _encoded(a_words: ByteLevelTokens, b_words: PieceTokens, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a text on both sides; none if those of pieces are not a space and the text.

    Byte-level tokens only ever merge the bytes of a text, so they always add up to it."""
    if text:
        pieces = b_words.encode(text.decode())
        if b"".join(map(b_words.bytes.__getitem__, pieces.tolist())) == b" " + text:
            return a_words.encode(text.decode()), pieces
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def _align(a_words: ByteLevelTokens, b_words: PieceTokens, texts: list[bytes | None], pair_type: np.dtype) -> list[Sequence]:
    """The values of ``COLUMNS`` for some texts."""
    pairs = [_encoded(a_words, b_words, text) for text in texts]
    a, b = (Side(words, [pair[n] for pair in pairs]) for n, words in enumerate((a_words, b_words)))
    in_a, in_b = overlaps(a, b)
    together = a.end[in_a] == b.end[in_b]
    last_a, last_b = np.sort(in_a[together]), np.sort(in_b[together])  # in step: one pair per shared end
    text_of = b.tokens["text"].to_numpy()[last_b]
    n_groups = np.bincount(text_of, minlength=len(texts))

    # Ids of each group, side a before side b, with the mark that follows each.
    place, labels = [], []
    for side, last, base in ((a, last_a, 0), (b, last_b, 2 * a_words.size)):
        closes = np.zeros(len(side.ids), np.int64)
        closes[last] = 1
        group = np.cumsum(closes) - closes
        others = np.concatenate([[0], last_b + 1])[group] if side is a else last_a[group] + 1
        place.append(np.arange(len(side.ids)) + others)
        labels.append(base + 2 * side.ids + closes)
    ordered = np.zeros(len(a.ids) + len(b.ids), np.int64)
    ordered[np.concatenate(place)] = np.concatenate(labels)
    names = _names(a_words.size, b_words.size)
    links = (b.ids[last_b] * a_words.size + a.ids[last_a]).astype(pair_type)
    groups, links_of = [], []
    token = link = 0
    for n_tokens, n_links in zip((a.counts + b.counts).tolist(), n_groups.tolist()):
        groups.append("".join(map(names.__getitem__, ordered[token : token + n_tokens].tolist()))[:-1])
        links_of.append(links[link : link + n_links].tobytes())
        token, link = token + n_tokens, link + n_links
    return [a.counts, b.counts, n_groups, n_groups, groups, links_of]


def _names(a_size: int, b_size: int) -> list[str]:
    """Each id with the mark after it: ids of a group are cut by commas, its sides by ``|``,
    groups by ``;``."""
    known = process_cache("token-names")
    if (a_size, b_size) not in known:
        known[a_size, b_size] = [
            f"{n}{mark}" for size, marks in ((a_size, ",|"), (b_size, ",;")) for n in range(size) for mark in marks
        ]
    return known[a_size, b_size]


def _vocabulary(kind: type, path: str) -> ByteLevelTokens | PieceTokens:
    known = process_cache("vocabularies")
    if path not in known:
        known[path] = kind(path)
    return known[path]


class Alignment:
    """Alignment of a byte-level vocabulary (side a) with a vocabulary of pieces (side b)."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.paths = byte_level_path, piece_path
        a, b = self._vocabularies()
        self.a_size, self.b_size = a.size, b.size
        self.pair_type = np.dtype("<u4" if a.size * b.size <= 1 << 32 else "<u8")

    def _vocabularies(self) -> tuple[ByteLevelTokens, PieceTokens]:
        return _vocabulary(ByteLevelTokens, self.paths[0]), _vocabulary(PieceTokens, self.paths[1])

    def align(self, documents: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """The ``keep`` columns and the alignment of each text.

        ``groups`` lists the ids between two shared token ends, like ``a1,a2|b1;a3|b2,b3``.
        ``links`` holds one number per pair of tokens that end together: the id in b times
        the size of a plus the id in a. NULL and empty texts, and texts that one of the
        vocabularies does not give back byte by byte, have no tokens: zeros and empty
        values. Repeated rows are aligned like any other; a new column replaces an input
        column of the same name.
        """

        def compute(texts: pa.Array) -> list[pa.Array]:
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            aligned = _align(*self._vocabularies(), texts.to_pylist(), self.pair_type)
            return [pa.array(values, kind) for values, kind in zip(aligned, kinds)]

        return map_texts(documents, text_col, COLUMNS, compute, list(keep), CHUNK_BYTES)

    def link_counts(self, aligned: DataFrame) -> DataFrame:
        """``pair, n``: how often each pair of ids is linked in all texts."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, n = np.unique(self._pairs(batch.column(0)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

        return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))

    def _pairs(self, links: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(links.to_pylist()), self.pair_type)

    def link_support(self, aligned: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns with ``n_best``, the links of a text that are the most
        frequent for their id in b (ties included), and ``count_sum``, the sum of the counts
        of all its links.

        Of two linked tokens one ends with the other's bytes, so an id has at most one
        partner per byte of it and there are fewer different pairs than bytes in both
        vocabularies, however large the corpus. That table is sent to all tasks.
        """
        table = self.link_counts(aligned).toArrow().sort_by("pair")
        pairs, counts = (table.column(n).to_numpy() for n in ("pair", "n"))
        best = pd.Series(counts).groupby(pairs // self.a_size).transform("max").to_numpy() == counts
        known = aligned.sparkSession.sparkContext.broadcast((pairs, counts, best))

        def compute(links: pa.Array) -> list[pa.Array]:
            pairs, counts, best = known.value
            found = np.searchsorted(pairs, self._pairs(links))
            sizes = [len(link.as_py()) // self.pair_type.itemsize for link in links]
            ends = np.cumsum([0, *sizes])
            return [
                pa.array(np.diff(np.concatenate([[0], np.cumsum(values[found], dtype=np.int64)])[ends]))
                for values in (best, counts)
            ]

        return map_texts(aligned, "links", "n_best long, count_sum long", compute, list(keep))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers line up on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    alignment = Alignment(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    aligned = alignment.align(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    stored = materialize(aligned.select(*counts, digest.alias("groups_sha256"), "links"), "alignment")
    supported = alignment.link_support(stored, [*counts, "groups_sha256"])
    return supported.select(*counts, "n_best", "count_sum", "groups_sha256")
