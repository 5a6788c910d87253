"""Helpers shared by the text operators: reading a corpus, mapping texts, cutting lineage."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    What follows then starts from the written table: a lost executor costs no
    recomputation of what led to it, and nothing runs twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    text_col: str,
    new_columns: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    keep: Sequence[str],
    most_bytes: int | None = None,
) -> DataFrame:
    """The ``keep`` columns of ``df`` followed by columns computed from its texts.

    ``compute`` gets the UTF-8 texts of one Arrow batch as a binary array (NULL for
    NULL) and returns one array per column of the DDL string ``new_columns``. A new
    column replaces an input column of the same name. With ``most_bytes`` batches are cut
    into parts with about as many bytes of text.
    """
    added = StructType.fromDDL(new_columns)
    kept = [c for c in keep if c not in added.names]
    source = df.select(*[df[f"`{c}`"] for c in kept])
    schema = StructType([*source.schema.fields, *added.fields])
    place = kept.index(text_col) if text_col in kept else len(kept)
    if place == len(kept):
        source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text_col}`"].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(_parts(b, place, most_bytes) for b in batches):
            texts = batch.column(place).cast(pa.binary())
            arrays = [*batch.columns[: len(kept)], *compute(texts)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch, text: int, most_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """The batch in slices that end once their texts reach ``most_bytes``."""
    if most_bytes is None or not len(batch):
        yield batch
        return
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(text)).to_pylist(), 1):
        size += length or 0
        if size >= most_bytes or row == len(batch):
            yield batch.slice(start, row - start)
            start, size = row, 0


def process_cache(name: str) -> dict:
    """A dict that lives as long as this Python process; workers serve many tasks."""
    return sys.modules.setdefault(f"riskloom-cache:{name}", {})
