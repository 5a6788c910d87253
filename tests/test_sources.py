import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from riskloom.operators.profile import compact, profile_schema
from riskloom.sources.tables import (
    CATALOG_TABLES,
    DECLARED_SCHEMAS,
    load_catalog,
    read_declared,
    read_projected,
    tables_from_csv,
)
from tests.conftest import tables_dir


def test_csv_catalog_matches_parquet(spark, sf001):
    folder = tempfile.mkdtemp(prefix="riskloom-csv-")
    for table in CATALOG_TABLES.values():
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        df.write.option("header", True).csv(f"{folder}/{table}.csv")
    from_csv = load_catalog(spark, folder, fmt="csv")
    from_parquet = load_catalog(spark, sf001)
    for name in CATALOG_TABLES:
        a, b = from_csv[name], from_parquet[name]
        assert a.dtypes == b.dtypes
        assert a.count() == b.count()
        assert a.select("sk_id_curr").exceptAll(b.select("sk_id_curr")).count() == 0


def test_csv_bad_values_become_null(spark):
    folder = tempfile.mkdtemp(prefix="riskloom-csv-bad-")
    path = os.path.join(folder, "bureau.csv")
    # Made-up rows for the test: a missing-value token, text in a number
    # column and an empty field.
    with open(path, "w") as fh:
        fh.write("sk_id_curr,sk_id_bureau,credit_active,days_credit,amt_annuity\n")
        fh.write("1,10,Active,-100,NA\n")
        fh.write("2,11,NA,oops,5.5\n")
        fh.write("3,12,,-7,\n")
    from riskloom.sources.tables import read_csv_typed

    rows = read_csv_typed(spark, path, DECLARED_SCHEMAS["bureau"]).orderBy("sk_id_curr").collect()
    assert [r["amt_annuity"] for r in rows] == [None, 5.5, None]
    assert [r["days_credit"] for r in rows] == [-100, None, -7]
    assert [r["credit_active"] for r in rows] == ["Active", None, None]
    assert rows[0]["credit_type"] is None


def test_projected_scan_fails_on_missing_column(spark, sf001):
    path = f"{sf001}/installments_payments.parquet"
    assert read_projected(spark, path, ["sk_id_curr"]).columns == ["sk_id_curr"]
    try:
        read_projected(spark, path, ["sk_id_curr", "no_such_column"])
    except ValueError as err:
        assert "no_such_column" in str(err)
    else:
        raise AssertionError("a missing column must fail")


def test_compact_applies_profile(spark, sf001):
    cards = spark.read.parquet(f"{sf001}/credit_card_balance.parquet")
    prof = profile_schema(cards)
    narrow = compact(cards, prof)
    types = dict(narrow.dtypes)
    assert types["sk_dpd"] in ("tinyint", "smallint", "int")
    assert narrow.where(F.col("sk_id_curr").isNull()).count() == 0


def test_tables_from_csv_equal_the_typed_tables(spark, tmp_path):
    source = tables_dir("sf0.001")
    for name in DECLARED_SCHEMAS:
        duckdb.execute(f"COPY (FROM '{source}/{name}.parquet') TO '{tmp_path}/{name}.csv' (HEADER)")
    converted = tables_from_csv(spark, str(tmp_path))
    for name in DECLARED_SCHEMAS:
        # A month written as "n/a" is missing in either format.
        want = read_declared(spark, source, name).replace("n/a", None)
        got = read_declared(spark, converted, name)
        assert got.dtypes == want.dtypes
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, name
