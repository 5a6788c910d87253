"""How well each feature alone separates defaulters from others, before any training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import float32_sql, quoted
from riskloom.operators.joins import attach_features
from riskloom.operators.metrics import ranking_metrics
from riskloom.operators.rollup import STATS, column_roles, share_columns
from riskloom.plans.features import KEY, Vocabularies, v3_blocks, v3_vocabularies
from riskloom.plans.history import (
    BB2_COLUMNS,
    CARD_COLUMNS,
    INST2_COLUMNS,
    POS_COLUMNS,
    WINDOWS,
)
from riskloom.sources.tables import read_declared

# A feature: SQL of its value, then block, source column, category and statistic.
Feature = tuple[str, str, str, str | None, str]


def _numbers(block: str, columns: list[str]) -> list[Feature]:
    return [(quoted(f"{block}__{c}__{stat}"), block, c, None, stat) for c in columns for stat in STATS]


def _shares(block: str, vocabulary: dict[str, list]) -> list[Feature]:
    return [
        (quoted(f"{block}__{name}__mean"), block, c, value, "share")
        for c, values in vocabulary.items()
        for (name, _), value in zip(share_columns(c, values), [*values, None])
    ]


def v3_features(spark: SparkSession, root: str, vocabularies: Vocabularies) -> list[Feature]:
    """Every V3 feature of an applicant; ``bureau`` repeats ``bureau3`` and is left out."""
    tables = {name: read_declared(spark, root, name) for name in ("application_train", "bureau", "previous_application")}
    numeric = {name: column_roles(df, KEY)[0] for name, df in tables.items()}
    application = [
        (float32_sql(quoted(c)), "application", c, None, "value") for c in numeric["application_train"] if c != "target"
    ]
    application += [
        (indicator, "application", c, value, "share")
        for c, values in vocabularies["application"].items()
        for (_, indicator), value in zip(share_columns(c, values), [*values, None])
    ]
    statuses = vocabularies["bureau_balance"]["status"]
    nested = [
        (quoted(f"bureau3__bb2__{name}__mean__{stat}"), "bureau3", "bb2__status", status, stat)
        for (name, _), status in zip(share_columns("status", statuses), [*statuses, None])
        for stat in STATS
    ]
    recent = []
    for window in WINDOWS:
        recent += _numbers(f"pos_last{window}", [c for c in POS_COLUMNS if c not in (KEY, "name_contract_status")])
        recent += _shares(f"pos_last{window}", vocabularies["pos_cash_balance"])
        recent += _numbers(f"cc_last{window}", [c for c in CARD_COLUMNS if c != KEY] + ["utilization"])
    return [
        *application,
        *_numbers("bureau3", numeric["bureau"] + [f"bb2__{c}__{stat}" for c in BB2_COLUMNS for stat in STATS]),
        *_shares("bureau3", vocabularies["bureau"]), *nested,
        *_numbers("prev", numeric["previous_application"]), *_shares("prev", vocabularies["previous_application"]),
        *_numbers("inst2", INST2_COLUMNS), *recent,
    ]


def feature_aucs(applicants: DataFrame, values: list[str], label: str) -> DataFrame:
    """``feature, n, auc`` for each SQL expression of ``values``, by its place in the list.

    All features are ranked by one job over their distinct values, so the number of jobs
    does not grow with that of the features. Applicants without a value are left out of a
    feature; a feature without any values has no row.
    """
    each = F.array(*[F.expr(f"CAST({value} AS FLOAT)") for value in values])
    rows = applicants.select(F.col(label).alias("y"), F.posexplode(each).alias("feature", "p"))
    return ranking_metrics(rows, ["feature"]).select("feature", "n", "auc")


def feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """AUC of every V3 feature of the labelled applicants, taken alone: above one half where
    higher values go with default, below where lower ones do."""
    train = read_declared(spark, root, "application_train")
    vocabularies = v3_vocabularies(spark, root, train)
    features = v3_features(spark, root, vocabularies)
    wide = attach_features(train, v3_blocks(spark, root, vocabularies), KEY)
    found = feature_aucs(wide, [value for value, *_ in features], "target")
    names = spark.createDataFrame(
        [(n, *labels) for n, (_, *labels) in enumerate(features)],
        "feature int, block string, source_column string, category string, stat string",
    )
    return names.join(found, "feature", "left").select(
        "block", "source_column", "category", "stat", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "auc"
    )
