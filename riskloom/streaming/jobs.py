"""Keeping per-applicant features and scores current as rows arrive.

History rows are read as a stream of Parquet files. Per-applicant statistics
are Spark streaming aggregations: the state store holds each applicant's
running count, sum, min and max (means follow from sums and counts), and the
checkpoint records progress durably, so a restarted query resumes from its
last committed batch without counting a row twice or missing one.

Each micro-batch emits only the applicants it changed (update mode). A
``foreachBatch`` sink writes them under ``updates/batch=<id>``, replacing
that folder if a batch is replayed after a failure, and the current table is
the latest version of every applicant: an upsert log keyed by
``sk_id_curr``, read through ``current_table``. Every ``COMPACT_EVERY`` batches
the job folds the log into a snapshot, so a read never scans more than one
snapshot and the batches since.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.boosting import mean_probability
from riskloom.operators.derive import payment_behaviour, with_utilization
from riskloom.operators.encode import numeric_matrix
from riskloom.operators.joins import attach_features
from riskloom.operators.rollup import (
    aggregate_table,
    numeric_stat_names,
    recent_rollup,
    stats_long,
)
from riskloom.plans.features import v3_blocks
from riskloom.plans.history import CARD_COLUMNS, KEY, WINDOWS
from riskloom.plans.saved import SavedSet, train_v3_set, unlabelled
from riskloom.session import ensure_checkpoint_dir, local_path, scratch_path, stored
from riskloom.sources.tables import DECLARED_SCHEMAS, INSTALMENT_COLUMNS, table_path

COMPACT_EVERY = 20
# Files that are there when a stream starts are worked off in at most this many batches.
BACKLOG_BATCHES = 4


def backlog_share(spark: SparkSession, path: str, schema: str) -> int:
    """Files per batch that work off those at ``path`` in ``BACKLOG_BATCHES``."""
    files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return max(1, -(-files // BACKLOG_BATCHES))


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table as a stream of files under a declared schema.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its folder restricted to that file name.

    Every batch may change, and then writes, most applicants, so the number of batches
    doesn't grow with the number of files.
    """
    reader = spark.readStream.schema(T.StructType.fromDDL(schema)).option(
        "maxFilesPerTrigger", backlog_share(spark, path, schema)
    )
    local = local_path(path)
    if "://" not in path.replace("file://", "") and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_upserts(
    aggregated: DataFrame, folder: str, keys: list[str], compact_every: int = COMPACT_EVERY,
) -> None:
    """Run an update-mode aggregation until its input is drained, writing each
    micro-batch's changed keys as an idempotent batch folder and a snapshot of
    all keys after every ``compact_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact_upserts(batch.sparkSession, folder, keys)

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(write)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_table(
    spark: SparkSession, folder: str, keys: list[str], snapshots_before: int | None = None
) -> DataFrame:
    """Latest version of every key: the newest snapshot (if any) plus the
    batches written after it. ``snapshots_before`` leaves out snapshots that
    cover that batch or a later one."""
    log = spark.read.parquet(f"{folder}/updates")
    values = [c for c in log.columns if c not in keys and c != "batch"]
    snapshots = _read_or_none(spark, f"{folder}/snapshots")
    if snapshots is not None and snapshots_before is not None:
        snapshots = snapshots.where(F.col("upto") < snapshots_before)
    upto = snapshots.agg(F.max("upto")).first()[0] if snapshots is not None else None
    if upto is not None:
        base = snapshots.where(F.col("upto") == upto).select(
            *keys, *values, F.col("upto").alias("batch")
        )
        log = base.unionByName(log.where(F.col("batch") > upto).select(*keys, *values, "batch"))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("__row")
    )
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def compact_upserts(spark: SparkSession, folder: str, keys: list[str]) -> int:
    """Write the current table as a snapshot covering every batch so far, so
    later reads scan one snapshot plus newer batches instead of the whole log.
    Repeating it after a failure replaces that snapshot from older ones.
    Returns the last batch the snapshot covers."""
    upto = spark.read.parquet(f"{folder}/updates").agg(F.max("batch")).first()[0]
    current_table(spark, folder, keys, upto).write.mode("overwrite").parquet(
        f"{folder}/snapshots/upto={upto}"
    )
    return upto


def instalment_behaviour_stream(
    spark: SparkSession, source: str, folder: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Maintain the ``inst2`` block from a stream of instalment files and
    return the current per-applicant table."""
    schema = DECLARED_SCHEMAS["installments_payments"]
    rows = read_stream(spark, source, schema).select(*INSTALMENT_COLUMNS)
    block = aggregate_table(payment_behaviour(rows), KEY, "inst2", vocabulary={})
    run_upserts(block, folder, [KEY], compact_every)
    return current_table(spark, folder, [KEY])


def stream_instalment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant payment behaviour kept current as instalments arrive."""
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "stream-inst2")
    return instalment_behaviour_stream(
        spark, table_path(root, "installments_payments"), folder
    )


def card_recent_stream(
    spark: SparkSession, source: str, folder: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Maintain the recent card block from a stream of statement files and
    return it in long form (applicant, window, column, statistics)."""
    schema = DECLARED_SCHEMAS["credit_card_balance"]
    rows = with_utilization(read_stream(spark, source, schema).select(*CARD_COLUMNS))
    block = recent_rollup(rows, KEY, "months_balance", "cc", WINDOWS, vocabulary={})
    numeric = [c for c in CARD_COLUMNS if c != KEY] + ["utilization"]
    entries = [
        ({"window_months": w, "source_column": c}, numeric_stat_names(f"cc_last{w}", c))
        for w in WINDOWS
        for c in numeric
    ]
    # The log has one wide row per applicant; only the current ones are made long.
    run_upserts(block, folder, [KEY], compact_every)
    return stats_long(current_table(spark, folder, [KEY]), KEY, entries)


def stream_card_recent_block(spark: SparkSession, root: str) -> DataFrame:
    """Recent card-statement features kept current as statements arrive."""
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "stream-cc")
    return card_recent_stream(spark, table_path(root, "credit_card_balance"), folder)


def application_scoring_stream(spark: SparkSession, root: str, folder: str, models: str) -> DataFrame:
    """Score applicants arriving on a stream with a saved set of fold models.

    Nothing is trained: a restarted stream loads the same set from the folder ``models``.
    The history blocks are built in batch, once; each arriving applicant is joined to them (a
    stream-static join), encoded with the saved vocabularies and scored. The file sink and
    its checkpoint append every score exactly once across restarts.
    """
    saved = SavedSet.load(spark, models)
    # The static side of a stream-static join is re-read on every trigger, so
    # the history blocks are computed once and written down.
    blocks = [stored(b, "block") for b in v3_blocks(spark, root, saved.vocabularies)]
    arriving = read_stream(
        spark, table_path(root, "application_test"), DECLARED_SCHEMAS["application_test"]
    )
    matrix, _ = numeric_matrix(
        attach_features(unlabelled(arriving), blocks, KEY), keep=(KEY, "split", "label"),
        vocabulary=saved.vocabularies["application"],
    )
    query = (
        mean_probability(saved.models, matrix, [KEY]).writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/scores")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(f"{folder}/scores").select(KEY, "p")


def stream_application_scoring(spark: SparkSession, root: str) -> DataFrame:
    """New applicants scored as they arrive, one score each."""
    ensure_checkpoint_dir(spark)
    models = train_v3_set(spark, root, labelled_only=False).save(spark, scratch_path(spark, "model-set"))
    return application_scoring_stream(spark, root, scratch_path(spark, "stream-scoring"), models)
