"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

Each block of a page is labelled main text or not from the elements around it and the
shape of its text, together with the label of the block before it. Weights are learned
from labelled pages by maximum likelihood; the best sequence of labels is found by the
Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.html_blocks import Block, leaf_blocks
from riskloom.llm.page_examples import labelled_pages
from riskloom.llm.tables import map_texts, read_table

TRAINING_PAGES = 400
STEPS = 150
RIDGE = 1e-4
_SENTENCE_END = re.compile(r"[.!?…]\W*$")


def block_features(block: Block) -> list[str]:
    """Names of the features that are on for a block."""
    words = block.text.count(" ") + 1
    linked = 3 * block.link_chars // max(1, len(block.text))
    return [
        "always", f"tag {block.tag}", f"length {min(words.bit_length(), 6)}", f"linked {min(linked, 3)}",
        f"sentence {bool(_SENTENCE_END.search(block.text))}", f"copyright {'©' in block.text}",
        *(f"in {name}" for name in block.context),
    ]


@dataclass
class BlockLabeller:
    weights: dict[str, float]  # in favour of main text
    steps: np.ndarray  # [label before, label]: log weight of each transition

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks labelled main text in the most likely labelling of the page."""
        (out_out, out_in), (in_out, in_in) = self.steps.tolist()
        best_out, best_in = 0.0, 0.0
        back: list[tuple[bool, bool]] = []
        for number, block in enumerate(blocks):
            gain = sum(self.weights.get(name, 0.0) for name in block_features(block))
            if number:
                from_in = best_in + in_out > best_out + out_out, best_in + in_in > best_out + out_in
                best_out, best_in = (
                    max(best_in + in_out, best_out + out_out), max(best_in + in_in, best_out + out_in)
                )
                back.append(from_in)
            best_in += gain
        label = best_in > best_out
        labels = [label]
        for from_in in reversed(back):
            label = from_in[label]
            labels.append(label)
        return [block for block, main in zip(blocks, reversed(labels)) if main]


def train_labeller(pages: Sequence[tuple[str, Sequence[bool]]]) -> BlockLabeller:
    """Fit the weights to pages whose leaf blocks are labelled, by gradient ascent on the
    likelihood, with all pages going through the forward and backward sums side by side."""
    parsed = [(leaf_blocks(html), labels) for html, labels in pages]
    names = sorted({n for blocks, _ in parsed for b in blocks for n in block_features(b)})
    place = {name: n for n, name in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in parsed)
    x = np.zeros((longest, len(parsed), len(names)), np.float32)
    y = np.zeros((longest, len(parsed)), np.int64)
    real = np.zeros((longest, len(parsed)), bool)
    for page, (blocks, labels) in enumerate(parsed):
        if len(blocks) != len(labels):
            raise ValueError(f"page {page} has {len(blocks)} blocks but {len(labels)} labels")
        for row, block in enumerate(blocks):
            x[row, page, [place[name] for name in block_features(block)]] = 1
        y[: len(labels), page] = labels
        real[: len(labels), page] = True
    flat = x.reshape(-1, len(names))
    follows = real[1:]
    seen = np.array([[(follows & (y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares, step_squares = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(STEPS):
        gain = (flat @ weights.astype(np.float32)).reshape(longest, -1)
        chances, expected = _marginals(np.where(real, gain, 0.0), steps, real)
        slope = flat.T @ ((y - chances) * real).reshape(-1).astype(np.float32) / real.sum() - RIDGE * weights
        step_slope = (seen - expected) / real.sum() - RIDGE * steps
        squares += slope**2
        step_squares += step_slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        steps += 0.3 * step_slope / np.sqrt(step_squares)
    return BlockLabeller(dict(zip(names, weights.tolist())), steps)


def _marginals(gain: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text for every block, and expected number of each transition."""
    length = len(gain)
    own = np.stack([np.zeros_like(gain), gain], axis=-1)
    forward, backward = own.copy(), np.zeros_like(own)
    for row in range(1, length):
        forward[row] += np.logaddexp.reduce(forward[row - 1][:, :, None] + steps, axis=1)
    for row in range(length - 2, -1, -1):
        ahead = np.logaddexp.reduce(steps + (own[row + 1] + backward[row + 1])[:, None, :], axis=2)
        backward[row] = np.where(real[row + 1][:, None], ahead, 0.0)
    both = forward + backward
    total = np.logaddexp.reduce(both, axis=-1, keepdims=True)
    pairs = forward[:-1, :, :, None] + steps + (own[1:] + backward[1:])[:, :, None, :] - total[:-1, :, :, None]
    expected = np.where(real[1:, :, None, None], np.exp(np.minimum(pairs, 0)), 0).sum(axis=(0, 1))
    return np.exp(both[..., 1] - total[..., 0]), expected


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html", keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """The ``keep`` columns and ``main_text``, blocks of main text with an empty line between.

    Inside a block every run of white space is one space. Pages without main text, empty
    and NULL ones have the empty text. Repeated rows give equal texts.
    """

    def compute(pages_html: pa.Array) -> Iterator[pa.Array]:
        found = (
            "\n\n".join(block.text for block in labeller.main_blocks(leaf_blocks(html.as_py().decode())))
            if html.is_valid else ""
            for html in pages_html
        )
        return [pa.array(found, pa.string(), size=len(pages_html))]

    return map_texts(pages, html_col, "main_text string", compute, list(keep))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    labeller = train_labeller(labelled_pages(TRAINING_PAGES))
    texts = extract_main_text(read_table(spark, tables_dir, "pages"), labeller)
    return texts.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
