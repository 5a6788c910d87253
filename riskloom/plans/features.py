"""Feature sets V1, V2 and V3: one wide row per applicant.

Train and test applicants are stacked with a ``split`` tag and joined to each
feature block once, instead of joining every block twice. Every block comes
out of a ``groupBy(sk_id_curr)`` and is joined on that same key, so the
blocks keep their hash partitioning and only the applicant side moves.

* V1: base application columns + ``bureau`` and ``prev`` blocks.
* V2: base + all-time ``bureau2`` (two-level over monthly balances),
  ``prev``, ``inst``, ``pos`` and ``cc`` blocks.
* V3: V1 + ``bureau3`` (two-level over the delinquency block ``bb2``),
  ``inst2`` (payment behaviour) and recent 6/12-month ``pos`` and ``cc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import month_number, quoted, sql_string
from riskloom.operators.encode import numeric_matrix, prepare_base
from riskloom.operators.joins import attach_features
from riskloom.operators.rollup import (
    aggregate_table,
    column_roles,
    fit_vocabulary,
    two_level_rollup,
)
from riskloom.plans.history import (
    KEY,
    bureau_balance_flagged,
    card_recent_block,
    instalment_block,
    pos_recent_block,
)
from riskloom.sources.tables import read_declared, read_table


Vocabularies = dict[str, dict[str, list]]


def base_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Train and test applicants stacked: key, split, label, shared columns."""
    train = read_declared(spark, root, "application_train")
    test = read_declared(spark, root, "application_test")
    return prepare_base(train, test, KEY, "target")


def v3_vocabularies(
    spark: SparkSession, root: str, base: DataFrame, own_history: bool = False
) -> Vocabularies:
    """Values of all text columns that V3 features are made of, by table; with ``own_history``
    only from the history of the applicants in ``base``.

    They name the columns of the blocks, so features built with the same vocabularies have
    the same columns whatever values a delivery holds.
    """
    history = ["bureau", "previous_application", "bureau_balance", "pos_cash_balance"]
    tables = {name: read_declared(spark, root, name) for name in history}
    if own_history:
        months = tables.pop("bureau_balance")
        tables = {name: df.join(base.select(KEY), KEY, "left_semi") for name, df in tables.items()}
        tables["bureau_balance"] = months.join(tables["bureau"].select("sk_id_bureau"), "sk_id_bureau", "left_semi")
    text = [f.name for f in base.schema.fields if f.dataType.simpleString() == "string" and f.name != "split"]
    found = {name: fit_vocabulary(df, column_roles(df, KEY)[1]) for name, df in tables.items()}
    return {"application": fit_vocabulary(base, text), **found}


def v1_blocks(spark: SparkSession, root: str) -> list[DataFrame]:
    return [
        aggregate_table(read_declared(spark, root, "bureau"), KEY, "bureau"),
        aggregate_table(read_declared(spark, root, "previous_application"), KEY, "prev"),
    ]


def features_v1(spark: SparkSession, root: str) -> DataFrame:
    """V1 rows for train and test applicants (``split`` tells them apart)."""
    return attach_features(base_applicants(spark, root), v1_blocks(spark, root), KEY)


def v2_blocks(spark: SparkSession, root: str) -> list[DataFrame]:
    bb = read_table(spark, root, "bureau_balance")
    bureau = read_declared(spark, root, "bureau")
    bureau2 = two_level_rollup(bureau, bb, "sk_id_bureau", KEY, "bb", "bureau2")
    cards = read_table(spark, root, "credit_card_balance")
    cards = cards.withColumn("months_balance", month_number("months_balance"))
    return [
        bureau2,
        aggregate_table(read_declared(spark, root, "previous_application"), KEY, "prev"),
        aggregate_table(read_table(spark, root, "installments_payments"), KEY, "inst"),
        aggregate_table(read_table(spark, root, "pos_cash_balance"), KEY, "pos"),
        aggregate_table(cards, KEY, "cc"),
    ]


def features_v2(spark: SparkSession, root: str) -> DataFrame:
    """V2 rows for train and test applicants (all-time history blocks)."""
    return attach_features(base_applicants(spark, root), v2_blocks(spark, root), KEY)


def v3_blocks(spark: SparkSession, root: str, vocabularies: Vocabularies) -> list[DataFrame]:
    """The blocks of V3. ``bureau`` repeats what ``bureau3`` says of the credits themselves,
    so one aggregate serves both."""
    bureau = read_declared(spark, root, "bureau")
    months = aggregate_table(
        bureau_balance_flagged(spark, root), "sk_id_bureau", "bb2", vocabularies["bureau_balance"]
    )
    bureau3 = aggregate_table(
        bureau.join(months, on="sk_id_bureau", how="left"), KEY, "bureau3", vocabularies["bureau"]
    )
    of_months = tuple(f"bureau3__{c}" for c in months.columns if c != "sk_id_bureau")
    own = [c for c in bureau3.columns if c != KEY and not c.startswith(of_months)]
    repeated = [F.col(quoted(c)).alias(c.replace("bureau3__", "bureau__", 1)) for c in own]
    previous = read_declared(spark, root, "previous_application")
    return [
        bureau3.select(KEY, *repeated, *[F.col(quoted(c)) for c in bureau3.columns if c != KEY]),
        aggregate_table(previous, KEY, "prev", vocabularies["previous_application"]),
        instalment_block(spark, root),
        pos_recent_block(spark, root, vocabularies["pos_cash_balance"]),
        card_recent_block(spark, root),
    ]


def features_v3(spark: SparkSession, root: str) -> DataFrame:
    """V3 rows for train and test applicants: V1 plus the two-level bureau,
    payment-behaviour and recent point-of-sale and card blocks."""
    base = base_applicants(spark, root)
    return attach_features(base, v3_blocks(spark, root, v3_vocabularies(spark, root, base)), KEY)


def v3_matrix_of(
    spark: SparkSession, root: str, base: DataFrame, vocabularies: Vocabularies
) -> tuple[DataFrame, list[str]]:
    """V3 features of the applicants ``base`` as one all-float matrix, and their names."""
    wide = attach_features(base, v3_blocks(spark, root, vocabularies), KEY)
    return numeric_matrix(wide, keep=(KEY, "split", "label"), vocabulary=vocabularies["application"])


def v3_matrix(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """V3 features encoded as one all-float matrix for both splits (joint
    category codes, so test columns match train), with ids and labels."""
    base = base_applicants(spark, root)
    return v3_matrix_of(spark, root, base, v3_vocabularies(spark, root, base))


def v3_train_test_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Aligned all-float V3 model matrix of train and test rows, with ids,
    split and labels beside the features."""
    return v3_matrix(spark, root)[0]


def feature_row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def block_of(column: str) -> str:
    """The feature block a V3 column belongs to: its prefix before ``__``,
    or ``base`` for application columns."""
    return column.split("__", 1)[0] if "__" in column else "base"


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per split and V3 feature block: the number of columns and the mean
    share of applicants whose value is missing, to see how much history each
    block covers. One aggregate pass over the V3 rows; the reshaping runs on
    its one row per split."""
    v3 = features_v3(spark, root)
    feats = [c for c in v3.columns if c not in (KEY, "split", "label")]
    counts = v3.groupBy("split").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.expr(f"count({quoted(c)})").alias(f"__c{i}") for i, c in enumerate(feats)],
    )
    entries = ", ".join(
        f"named_struct('block', {sql_string(block_of(c))}, 'filled', __c{i})"
        for i, c in enumerate(feats)
    )
    tall = counts.select("split", "__n", F.expr(f"inline(array({entries}))"))
    return tall.groupBy("split", "block").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.avg(F.lit(1.0) - F.col("filled") / F.col("__n")).alias("null_share"),
    )
