"""Reading the lender's tables.

Tables are read lazily, so Catalyst can push filters and column pruning into
the scan. Parquet is the primary format; CSV exports are read as text and then
typed with ``try_cast`` so a value that does not fit its declared type becomes
NULL instead of failing the job or being guessed as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import scratch_path

# Declared column types of the eight raw tables of a default-scoring export.
DECLARED_SCHEMAS: dict[str, str] = {
    "application_train": (
        "sk_id_curr bigint, target int, name_contract_type string, code_gender string, "
        "flag_own_car string, cnt_children int, amt_income_total double, amt_credit double, "
        "amt_annuity double, amt_goods_price double, name_income_type string, "
        "name_education_type string, occupation_type string, organization_type string, "
        "days_birth int, days_employed int, ext_source_1 double, ext_source_2 double, "
        "ext_source_3 double, region_rating_client int"
    ),
    "application_test": (
        "sk_id_curr bigint, name_contract_type string, code_gender string, "
        "flag_own_car string, cnt_children int, amt_income_total double, amt_credit double, "
        "amt_annuity double, amt_goods_price double, name_income_type string, "
        "name_education_type string, occupation_type string, organization_type string, "
        "days_birth int, days_employed int, ext_source_1 double, ext_source_2 double, "
        "ext_source_3 double, region_rating_client int"
    ),
    "bureau": (
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, credit_currency string, "
        "days_credit int, credit_day_overdue int, days_credit_enddate double, "
        "days_enddate_fact double, amt_credit_max_overdue double, cnt_credit_prolong int, "
        "amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_overdue double, "
        "credit_type string, amt_annuity double"
    ),
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
    "previous_application": (
        "sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double, "
        "amt_application double, amt_credit double, amt_down_payment double, "
        "amt_goods_price double, name_contract_status string, days_decision int, "
        "name_payment_type string, code_reject_reason string, name_goods_category string, "
        "cnt_payment double, days_first_due double, nflag_insured_on_approval double"
    ),
    "pos_cash_balance": (
        "sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double, "
        "cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int"
    ),
    "installments_payments": (
        "sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, "
        "num_instalment_number int, days_instalment double, days_entry_payment double, "
        "amt_instalment double, amt_payment double"
    ),
    "credit_card_balance": (
        "sk_id_prev bigint, sk_id_curr bigint, months_balance string, amt_balance double, "
        "amt_credit_limit_actual double, amt_drawings_atm_current double, "
        "amt_drawings_current double, amt_drawings_other_current double, "
        "amt_drawings_pos_current double, cnt_drawings_atm_current double, "
        "cnt_drawings_current int, cnt_drawings_other_current double, "
        "cnt_drawings_pos_current double, name_contract_status string, sk_dpd int"
    ),
}

# The processed catalog the feature jobs start from, keyed by short name.
CATALOG_TABLES: dict[str, str] = {
    "app_train": "application_train",
    "app_test": "application_test",
    "bureau": "bureau",
    "prev": "previous_application",
}

# Instalment columns the recent-behaviour features use.
INSTALMENT_COLUMNS = [
    "sk_id_prev",
    "sk_id_curr",
    "num_instalment_number",
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
]

# Text tokens a CSV export uses for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "-nan"]


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the export, as stored (Parquet)."""
    return spark.read.parquet(table_path(root, name))


def read_projected(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read only ``columns`` of a Parquet table; a missing column is an error.

    The projection reaches the scan, so only these columns are decoded.
    """
    columns = list(columns)
    df = spark.read.parquet(path)
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"columns {missing} are not in {path}")
    return df.select(*columns)


def conform(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns and types.

    Values that do not fit become NULL (``try_cast``); declared columns that
    are absent become typed NULLs; undeclared columns are dropped.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in struct.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


# How text is written to and read from CSV without loss: quotes are doubled, line breaks stay
# inside quotes, outer white space stays, NULL is an empty field and empty text a quoted one.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


# What the reader puts for a quoted empty field, to tell it from NULL until it is replaced.
_EMPTY = "\uffff\uffff"


def read_csv_typed(
    spark: SparkSession, path: str, schema: str | T.StructType, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read a header CSV under a declared schema, inferring nothing.

    Every field is read as text, fields that hold one of the ``missing`` tokens become
    NULL, and each column is then cast with ``try_cast`` so bad values are NULL, not errors.
    With no tokens only empty fields without quotes are NULL.

    Quoted fields may hold line breaks, so Spark reads a file in one task: large exports
    should come as several files.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = {**CSV_OPTIONS, "emptyValue": _EMPTY, "multiLine": True, "inferSchema": False, "maxCharsPerColumn": -1}
    raw = spark.read.options(**options).csv(path)
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for field in struct.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.when(F.col(f"`{src}`") == _EMPTY, "").otherwise(F.col(f"`{src}`"))
        cleaned = F.when(~F.trim(text).isin(list(missing)), text) if missing else text
        if isinstance(field.dataType, T.StringType):
            cols.append(cleaned.alias(field.name))
        else:
            cols.append(F.trim(cleaned).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The processed catalog (``app_train``, ``app_test``, ``bureau``, ``prev``)
    under declared schemas."""
    out = {}
    for short, name in CATALOG_TABLES.items():
        schema = DECLARED_SCHEMAS[name]
        if fmt == "csv":
            out[short] = read_csv_typed(spark, table_path(root, name, "csv"), schema)
        else:
            out[short] = conform(spark.read.parquet(table_path(root, name)), schema)
    return out


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table under its declared schema."""
    return conform(read_table(spark, root, name), DECLARED_SCHEMAS[name])


def tables_from_csv(
    spark: SparkSession, csv_root: str, names: Iterable[str] = tuple(DECLARED_SCHEMAS),
    missing: Sequence[str] = MISSING_TOKENS,
) -> str:
    """Convert an export of header CSV files to typed Parquet, once, and return the
    new folder: the tables folder to give to any feature or scoring job.

    Jobs read some tables several times and only a few of their columns, which
    Parquet serves and CSV does not.
    """
    root = scratch_path(spark, "tables")
    for name in names:
        table = read_csv_typed(spark, table_path(csv_root, name, "csv"), DECLARED_SCHEMAS[name], missing)
        table.write.parquet(table_path(root, name))
    return root
