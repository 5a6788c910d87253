"""Category values that differ by case only, hold dots, read like ``nan``, or are very many."""

import pytest
from pyspark.sql import functions as F

from riskloom.functions.expressions import month_number
from riskloom.operators.encode import numeric_matrix
from riskloom.operators.metrics import ranking_metrics
from riskloom.operators.joins import attach_features
from riskloom.operators.rollup import aggregate_table, category_shares
from riskloom.operators.splits import stratified_folds

VALUES = ["A", "a", "x.y", "nan", None]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(k, v) for k in (1, 2) for v in VALUES[k - 1 :]], "k long, c string")


def test_shares_keep_look_alike_values_apart(rows):
    got = {(r.k, r.value): r.share for r in category_shares(rows, ["k"], ["c"], rows).collect()}
    assert got == {(k, v): (0 if (k, v) == (2, "A") else 1 / (6 - k)) for k in (1, 2) for v in VALUES}


def test_wide_block_of_look_alike_values_can_be_joined(spark, rows):
    block = aggregate_table(rows, "k", "b")
    joined = attach_features(spark.createDataFrame([(1,), (3,)], "k long"), [block], "k").orderBy("k")
    first, other = joined.collect()
    assert list(first)[1:] == pytest.approx([0.2] * 5) and list(other)[1:] == [None] * 5


def test_thousands_of_values(spark):
    many = spark.range(5000).select(F.lit(1).alias("k"), F.format_string("v%04d", "id").alias("c"))
    shares = category_shares(many, ["k"], ["c"], many)
    assert shares.agg(F.count("*"), F.round(F.sum("share"), 9)).first() == (5001, 1.0)
    codes, names = numeric_matrix(many, keep=("k",))
    assert codes.agg(F.countDistinct(names[0]), F.max(names[0])).first() == (5000, 4999.0)


def test_only_plain_numbers_are_months(spark):
    texts = ["-7", " -7.0 ", "NaN", "Infinity", "-3d", "n/a", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "m string").select(month_number("m"))
    assert [r[0] for r in found.collect()] == [-7.0, -7.0] + [None] * 6


def test_no_scores_give_no_metrics(spark):
    none = spark.createDataFrame([], "y int, p double")
    assert ranking_metrics(none, [], "y", "p").collect()[0]["auc"] is None


def test_folds_of_a_dominant_label_are_balanced(spark):
    people = spark.range(3000).select(F.col("id").alias("sk_id_curr"), (F.col("id") % 50 == 0).cast("int").alias("label"))
    sizes = stratified_folds(people).groupBy("label", "fold").count().collect()
    assert {(r["label"], r["count"]) for r in sizes} == {(0, 588), (1, 12)}


def test_shares_of_one_column_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(2000).selectExpr("id AS k", "'a' AS c")
        shares = category_shares(rows, ["k"], ["c"], rows)
        sizes = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and max(sizes) < 2000
