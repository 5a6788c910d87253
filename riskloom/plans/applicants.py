"""Jobs over the applicant tables: loading, profiling, encoding and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.encode import (
    align_schema,
    numeric_matrix,
    one_hot_joint,
    prepare_base,
    sanitized_value_names,
    union_splits,
)
from riskloom.operators.profile import profile_schema
from riskloom.operators.splits import class_weights, stratified_folds, stratified_holdout
from riskloom.sources.tables import (
    CATALOG_TABLES,
    INSTALMENT_COLUMNS,
    load_catalog,
    read_projected,
    read_table,
    table_path,
)

KEY = "sk_id_curr"


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Read the processed catalog under declared schemas; one row per entry
    with its row and column counts."""
    cat = load_catalog(spark, root)
    counts = None
    for name, df in cat.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("name"),
            F.col("n_rows").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{short}' AS name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {table})) AS INTEGER) AS n_columns FROM {table}"
    for short, table in CATALOG_TABLES.items()
)


def instalments_projected(spark: SparkSession, root: str) -> DataFrame:
    """The instalment columns the behaviour features use, and no others."""
    return read_projected(spark, table_path(root, "installments_payments"), INSTALMENT_COLUMNS)


SCAN_PROJECTED_SQL = f"SELECT {', '.join(INSTALMENT_COLUMNS)} FROM installments_payments"


def card_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type per card-statement column and low-cardinality text."""
    return profile_schema(read_table(spark, root, "credit_card_balance"))


def applicants_base(spark: SparkSession, root: str) -> DataFrame:
    """Train and test applicants with split, integer label and shared columns."""
    cat = load_catalog(spark, root)
    return prepare_base(cat["app_train"], cat["app_test"], KEY, "target")


_SHARED = (
    "name_contract_type, code_gender, flag_own_car, cnt_children, amt_income_total, "
    "amt_credit, amt_annuity, amt_goods_price, name_income_type, name_education_type, "
    "occupation_type, organization_type, days_birth, days_employed, ext_source_1, "
    "ext_source_2, ext_source_3, region_rating_client"
)

PREPARE_BASE_SQL = f"""
SELECT sk_id_curr, 'train' AS split, CAST(target AS INTEGER) AS label, {_SHARED}
FROM application_train
UNION ALL
SELECT sk_id_curr, 'test' AS split, CAST(NULL AS INTEGER) AS label, {_SHARED}
FROM application_test
"""


def test_aligned_to_train(spark: SparkSession, root: str) -> DataFrame:
    """Test applicants with the training table's columns, order and types."""
    cat = load_catalog(spark, root)
    return align_schema(cat["app_test"], cat["app_train"])


ALIGN_SCHEMA_SQL = f"""
SELECT sk_id_curr, CAST(NULL AS INTEGER) AS target, {_SHARED} FROM application_test
"""


def applicants_union(spark: SparkSession, root: str) -> DataFrame:
    """All train and test applicants stacked by column name with a split tag."""
    cat = load_catalog(spark, root)
    return union_splits(cat["app_train"], cat["app_test"])


UNION_SPLITS_SQL = f"""
SELECT sk_id_curr, target, {_SHARED}, 'train' AS split FROM application_train
UNION ALL
SELECT sk_id_curr, CAST(NULL AS INTEGER), {_SHARED}, 'test' AS split FROM application_test
"""


def applicant_value_names(spark: SparkSession, root: str) -> DataFrame:
    """Safe, unique column names for indicator features of every text value."""
    app = read_table(spark, root, "application_train")
    pairs = sanitized_value_names(app, skip=(KEY,))
    return spark.createDataFrame(pairs, "raw_name string, clean_name string")


def applicants_numeric_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Both applicant tables as one all-float matrix with joint text codes."""
    return numeric_matrix(applicants_base(spark, root), keep=(KEY, "split", "label"))[0]


def _code_sql(c: str) -> str:
    return (
        f"CAST(coalesce((SELECT i FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i FROM "
        f"(SELECT DISTINCT {c} AS v FROM both_ WHERE {c} IS NOT NULL)) WHERE v = b.{c}), -1) "
        f"AS FLOAT) AS {c}"
    )


_TEXT = ["name_contract_type", "code_gender", "flag_own_car", "name_income_type",
         "name_education_type", "occupation_type", "organization_type"]
_NUMS = ["cnt_children", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price",
         "days_birth", "days_employed", "ext_source_1", "ext_source_2", "ext_source_3",
         "region_rating_client"]


def _matrix_cols() -> str:
    cols = []
    for c in [x.strip() for x in _SHARED.split(",")]:
        cols.append(_code_sql(c) if c in _TEXT else f"CAST({c} AS FLOAT) AS {c}")
    return ", ".join(cols)


NUMERIC_MATRIX_SQL = f"""
WITH both_ AS ({PREPARE_BASE_SQL})
SELECT b.sk_id_curr, b.split, b.label, {_matrix_cols()} FROM both_ b
"""


def applicants_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Both applicant tables with every text column one-hot encoded jointly."""
    cat = load_catalog(spark, root)
    return one_hot_joint(cat["app_train"], cat["app_test"], KEY, "target")[0]


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_train").select(
        KEY, F.col("target").cast("int").alias("label")
    )


def applicant_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five seeded, label-balanced cross-validation folds (seed 42)."""
    return stratified_folds(_labelled(spark, root), k=5, seed=42)


def applicant_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, label-balanced 85/15 split into training and validation."""
    return stratified_holdout(_labelled(spark, root), share=0.15, seed=42)


def applicant_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights that make defaults weigh as much in total as repayments."""
    return class_weights(_labelled(spark, root))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE target = 0) AS n_neg,
                  count(*) FILTER (WHERE target = 1) AS n_pos FROM application_train)
SELECT 0 AS label, CAST(n_neg AS BIGINT) AS n, 1.0::DOUBLE AS weight FROM c
UNION ALL
SELECT 1, CAST(n_pos AS BIGINT), CAST(n_neg AS DOUBLE) / greatest(n_pos, 1) FROM c
"""
