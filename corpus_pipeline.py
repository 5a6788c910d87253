"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written
as Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import without_benchmark_passages
from riskloom.llm.language import UNDETERMINED, identify_language, train_language_model
from riskloom.llm.mixing import mixed
from riskloom.llm.near_duplicates import one_per_group
from riskloom.llm.tables import materialize, read_table
from riskloom.llm.token_records import (
    default_tokenizer,
    read_token_records,
    token_digest,
    write_token_records,
)


def language_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told and label them with it."""
    found = identify_language(docs, train_language_model(docs))
    found = found.where(found["lang_pred"] != UNDETERMINED).withColumn("lang", found["lang_pred"])
    return found.select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return one_per_group(docs, shingle_words=4, max_distance=4)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that the sources reach their target shares."""
    return mixed(docs)


def token_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files; returns what is read back, one row per document."""
    return token_digest(read_token_records(write_token_records(docs, default_tokenizer())))


STAGES = [
    ("language ID", language_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("mixing sources to target weights", mixing_stage),
    ("token-ID / binary output", token_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
