"""Token ids of a corpus as binary record files that can be read in any order.

A token file is a sequence of records, each framed as

    length of the payload        8 bytes, unsigned
    masked CRC-32 of those 8     4 bytes
    payload
    masked CRC-32 of the payload 4 bytes

with all numbers little-endian. The payload is the document id (8 bytes, signed)
followed by its token ids, 2 or 4 bytes each. Checksums are masked (rotated and shifted by
a constant) so that files which themselves hold checksums stay well protected. Beside each
file lies an index with, per record, its byte offset and the number of tokens before it.

Files are written under names of their own by each task attempt, and a manifest table
lists those of the attempts that succeeded; lost or repeated tasks leave no trace in it.
"""

from __future__ import annotations

import os
import posixpath
import random
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import process_cache, read_table
from riskloom.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FRAME_BYTES = 16
ID_BYTES = 8
MASK_DELTA = 0xA282EAD8
# Distinct words whose ids a worker remembers; beyond that it starts afresh.
KNOWN_WORDS = 600_000
# Up to this length a word is also remembered together with its closing mark.
SHORT_WORD = 6
# Token bytes returned to Spark at a time.
READ_BYTES = 16 << 20

MANIFEST = "shard int, path string, records long, tokens long, token_bytes int"


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    rotated = (crc >> 15 | crc << 17) & 0xFFFFFFFF
    return ((rotated + MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_crc(length), payload, masked_crc(payload)))


def unframe(record: bytes) -> bytes:
    """The payload of a record; an error if either checksum or the length is wrong."""
    length, payload = record[:8], record[12:-4]
    if (
        int.from_bytes(length, "little") != len(payload)
        or record[8:12] != masked_crc(length)
        or record[-4:] != masked_crc(payload)
    ):
        raise ValueError("corrupt token record")
    return payload


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path behind a URI as Spark writes it (``file:/x`` included)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class WordTokens(dict):
    """Token ids, as bytes, of lower-cased words cut at white space.

    The tokenizer of these files ignores case, drops white space and never joins words
    across it, so the ids of a text are those of its words in a row, and each distinct
    word needs the tokenizer once. A closing comma or full stop is looked up separately.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: bytes) -> bytes:
        if word[-1] in b".," and word[-2:-1].isalpha():
            found = self[word[:-1]] + self[word[-1:]]
            if len(word) > SHORT_WORD:
                return found
        elif word.isalpha():  # ASCII letters only: nothing to normalise or split
            found = np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], self.kind).tobytes()
        else:
            found = self._whole(word)
        self[word] = found
        return found

    def _whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return np.array(ids, self.kind).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text. One that may name special tokens, where case matters, goes to the
        tokenizer as it is."""
        if not text:
            return b""
        if b"<|" in text:
            return self._whole(text)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


def write_token_records(
    documents: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and write token files in ascending id order.

    Returns the manifest, one row per file in that order. ``out_dir`` is a new folder in
    storage that all executors share (by default in the session's scratch folder). An
    empty or NULL text is a record of the end id alone; repeated ids give one record each,
    and a NULL id is written as the smallest 64-bit integer. No documents, no files.
    """
    spark = documents.sparkSession
    out_dir = out_dir or scratch_path(spark, "tokens")
    smallest = F.lit(-(1 << 63))
    rows = documents.select(
        F.coalesce(F.col(id_col).cast("long"), smallest).alias("id"), F.col(text_col).alias("text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = process_cache("word-tokens")
        words = known.get(tokenizer_path) or known.setdefault(tokenizer_path, WordTokens(tokenizer_path))
        end = np.array([end_id], words.kind).tobytes()
        shard = TaskContext.get().partitionId()
        storage, folder = open_folder(out_dir)
        storage.create_dir(folder, recursive=True)
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}"
        index, offset, tokens = [], 0, 0
        out = None
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                out = out or storage.open_output_stream(posixpath.join(folder, f"{name}.rec"))
                ids = words.encode(text.as_py()) + end
                record = frame(doc.to_bytes(ID_BYTES, "little", signed=True) + ids)
                index.append((offset, tokens))
                out.write(record)
                offset += len(record)
                tokens += len(ids) // words.kind.itemsize
        if out is None:
            return
        out.close()
        with storage.open_output_stream(posixpath.join(folder, f"{name}.idx")) as file:
            file.write(np.array([*index, (offset, tokens)], "<u8").tobytes())
        row = [shard], [posixpath.join(out_dir, name)], [len(index)], [tokens], [words.kind.itemsize]
        kinds = pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()
        names = ["shard", "path", "records", "tokens", "token_bytes"]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], names=names)

    manifest = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, MANIFEST)
    path = posixpath.join(out_dir, "manifest")
    manifest.write.parquet(path)
    return spark.read.schema(MANIFEST).parquet(path).orderBy("shard")


def read_token_records(manifest: DataFrame, shuffle_seed: int | None = None) -> DataFrame:
    """Every record as ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` counts the tokens of all records before it and ``token_ids`` holds unsigned
    32-bit little-endian integers. Checksums are verified. With ``shuffle_seed`` each
    file is read in a random order by its index instead of front to back.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: the running total and the deal of one file per task are small.
    files = manifest.select(
        "path", "token_bytes", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first")
    ).repartition(max(1, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_file(file["path"], file["token_bytes"], file["first"], shuffle_seed)

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def _read_file(
    path: str, token_bytes: int, first: int, shuffle_seed: int | None
) -> Iterator[pa.RecordBatch]:
    storage, name = open_folder(path)
    with storage.open_input_file(f"{name}.idx") as file:
        index = np.frombuffer(file.read(), "<u8").reshape(-1, 2).tolist()
    order = list(range(len(index) - 1))
    if shuffle_seed is not None:
        random.Random(f"{shuffle_seed} {posixpath.basename(path)[:13]}").shuffle(order)
    rows: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "token_ids"])

    with storage.open_input_file(f"{name}.rec") as file:
        for n in order:
            (offset, tokens), (end, _) = index[n], index[n + 1]
            file.seek(offset)
            payload = unframe(file.read(end - offset))
            ids = np.frombuffer(payload, f"<u{token_bytes}", offset=ID_BYTES).astype("<u4")
            doc = int.from_bytes(payload[:ID_BYTES], "little", signed=True)
            rows.append((doc, first + tokens, len(ids), ids.tobytes()))
            size += ids.nbytes
            if size >= READ_BYTES:
                yield batch()
                rows, size = [], 0
    if rows:
        yield batch()


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digest(records: DataFrame) -> DataFrame:
    """Position, length and checksum of every record's token ids."""
    return records.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report what is read back from them."""
    documents = read_table(spark, tables_dir, "documents")
    manifest = write_token_records(documents, default_tokenizer())
    return token_digest(read_token_records(manifest))
