"""64-bit SimHash fingerprints of texts and the Golay-code keys that find close ones.

A fingerprint summarises the word shingles of a text: bit ``i`` is set when more
than half of the shingle hashes have bit ``i`` set, so texts that share most
shingles get fingerprints that differ in few bits.

Two fingerprints that differ in at most four bits are found without comparing all
pairs. The 64 bits are cut into three segments of at most 23 bits. Four errors
spread over three segments leave either a segment without any error, or two
segments with exactly one error each:

* no error: the segment itself is a shared key;
* one error in each of two segments: the binary Golay code gives shared keys. It is
  perfect, so every 23-bit word lies within three bits of exactly one codeword, its
  centre. A word one bit away from it is then within four bits of that same centre.
  Pairing "my centre" on one segment with "codewords within four bits of me" on the
  other makes both fingerprints emit a common key, whichever side each one takes.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from xxhash import xxh64_digest

HASH_SEED = 42
MAX_DISTANCE = 4
# (lowest bit, width) of each segment; together they cover the fingerprint once.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
# Shingles hashed at a time, so a very long text needs no more memory than this many.
SHINGLE_BLOCK = 1 << 16

# Generator polynomial of the (23, 12) binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_GENERATOR = 0b110001110101
GOLAY_LENGTH = 23
CHECK_BITS = 11

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
_COLUMN_OFFSETS = (np.arange(8) * 256).astype(np.uint16)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time. A text with fewer words than a shingle is one
    shingle; a text without words, or NULL, has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    histogram = np.zeros(8 * 256)
    for start in range(0, total, SHINGLE_BLOCK):
        part = words[start : start + SHINGLE_BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        digests = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
        cells = np.frombuffer(digests, np.uint8).reshape(-1, 8) + _COLUMN_OFFSETS
        histogram += np.bincount(cells.ravel(), minlength=8 * 256)
    ones = (histogram.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(GOLAY_LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def _error_table() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the error patterns of up to four bits that lead to a codeword.

    The first column is the pattern of at most three bits, which is unique. Words at
    distance three have five more patterns of four bits; others have none (repeated
    first pattern, masked out).
    """
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        grown = [patterns[-1][patterns[-1] < 1 << bit] | 1 << bit for bit in range(GOLAY_LENGTH)]
        patterns.append(np.concatenate(grown))
    errors = np.concatenate(patterns)
    syndromes = _syndromes(errors)
    order = np.argsort(syndromes, kind="stable")
    first = np.searchsorted(syndromes[order], np.arange(1 << CHECK_BITS))
    counts = np.bincount(syndromes, minlength=1 << CHECK_BITS)
    slot = np.arange(counts.max())
    valid = slot < counts[:, None]
    return errors[order][np.where(valid, first[:, None] + slot, first[:, None])], valid


_ERRORS, _ERROR_VALID = _error_table()


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of each 23-bit word, centre first,
    and which of the six slots are in use."""
    syndromes = _syndromes(words)
    return (words[:, None] ^ _ERRORS[syndromes]) >> CHECK_BITS, _ERROR_VALID[syndromes]


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which fingerprints at most four bits apart meet.

    Returns (position of the fingerprint, key, side). Two close fingerprints share a
    key on opposite sides (0 and 1), or a key on side 2, which matches itself.
    """
    bits = fingerprints.view(np.uint64)
    everyone = np.arange(len(bits))
    segments = [
        (bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        for low, width in SEGMENTS
    ]
    rows, keys, sides = [], [], []
    for number, segment in enumerate(segments):
        rows.append(everyone)
        keys.append(segment | (number + len(SEGMENT_PAIRS)) << 24)
        sides.append(np.full(len(bits), 2, np.int8))
    near = [near_codewords(segment) for segment in segments]
    for number, (a, b) in enumerate(SEGMENT_PAIRS):
        for side, (centre, around) in enumerate(((a, b), (b, a))):
            indices, valid = near[around]
            row, slot = np.nonzero(valid)
            halves = {centre: near[centre][0][row, 0], around: indices[row, slot]}
            rows.append(row)
            keys.append(halves[a] << 12 | halves[b] | number << 24)
            sides.append(np.full(len(row), side, np.int8))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)
