"""Jobs over the history tables: row derivations and per-key rollups.

Each job takes the folder holding the lender's tables and returns a lazy
DataFrame. Expected-result SQL for DuckDB, stating each job's result over the raw
tables, sits beside the job as a constant named for what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import age_band, age_years
from riskloom.operators.derive import (
    payment_behaviour,
    recent_rows,
    with_delinquency_flag,
    with_utilization,
)
from riskloom.operators.joins import attach_features, narrow_block
from riskloom.operators.rollup import (
    aggregate_table,
    category_shares,
    column_roles,
    numeric_stat_names,
    recent_rollup,
    stats_long,
)
from riskloom.plans._sql import long_union, stats_select
from riskloom.sources.tables import INSTALMENT_COLUMNS, read_projected, read_table, table_path

KEY = "sk_id_curr"
WINDOWS = (6, 12)

POS_COLUMNS = [
    "sk_id_prev",
    "sk_id_curr",
    "months_balance",
    "cnt_instalment",
    "cnt_instalment_future",
    "name_contract_status",
    "sk_dpd",
    "sk_dpd_def",
]
CARD_COLUMNS = [
    "sk_id_prev",
    "sk_id_curr",
    "months_balance",
    "amt_balance",
    "amt_credit_limit_actual",
    "amt_drawings_atm_current",
    "amt_drawings_current",
    "amt_drawings_pos_current",
    "amt_drawings_other_current",
    "cnt_drawings_atm_current",
    "cnt_drawings_current",
    "cnt_drawings_pos_current",
    "cnt_drawings_other_current",
]
BUREAU_BALANCE_COLUMNS = ["sk_id_bureau", "months_balance", "status"]
PREVIOUS_CATEGORY_COLUMNS = [
    "name_contract_type",
    "name_contract_status",
    "name_payment_type",
    "code_reject_reason",
    "name_goods_category",
]
BUREAU_NUMERIC_COLUMNS = [
    "sk_id_bureau",
    "days_credit",
    "credit_day_overdue",
    "days_credit_enddate",
    "days_enddate_fact",
    "amt_credit_max_overdue",
    "cnt_credit_prolong",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_credit_sum_overdue",
    "amt_annuity",
]
INST2_COLUMNS = ["payment_delay", "payment_ratio", "late_flag", "underpay_flag"]
BB2_COLUMNS = ["months_balance", "bb_delinq_flag"]


# ---------------------------------------------------------------- building blocks


def instalment_block(spark: SparkSession, root: str) -> DataFrame:
    """``inst2`` block: behaviour statistics over all instalments per applicant."""
    inst = read_projected(spark, table_path(root, "installments_payments"), INSTALMENT_COLUMNS)
    return aggregate_table(payment_behaviour(inst), KEY, "inst2")


def bureau_balance_flagged(spark: SparkSession, root: str) -> DataFrame:
    bb = read_projected(spark, table_path(root, "bureau_balance"), BUREAU_BALANCE_COLUMNS)
    return with_delinquency_flag(bb)


def bureau_balance_block(spark: SparkSession, root: str) -> DataFrame:
    """``bb2`` block: per credit, offsets and delinquency flag statistics."""
    bb = bureau_balance_flagged(spark, root).drop("status")
    return aggregate_table(bb, "sk_id_bureau", "bb2")


def pos_recent_block(spark: SparkSession, root: str, vocabulary=None) -> DataFrame:
    pos = read_projected(spark, table_path(root, "pos_cash_balance"), POS_COLUMNS)
    return recent_rollup(pos, KEY, "months_balance", "pos", WINDOWS, vocabulary)


def card_recent_block(spark: SparkSession, root: str) -> DataFrame:
    cards = with_utilization(
        read_projected(spark, table_path(root, "credit_card_balance"), CARD_COLUMNS)
    )
    return recent_rollup(cards, KEY, "months_balance", "cc", WINDOWS)


# ---------------------------------------------------------------- row derivations


def instalment_payment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Per instalment row: payment delay, paid-to-due ratio, late and
    underpaid flags (repeated rows kept)."""
    inst = read_projected(spark, table_path(root, "installments_payments"), INSTALMENT_COLUMNS)
    return payment_behaviour(inst)


PAYMENT_BEHAVIOUR_SQL = """
SELECT sk_id_curr,
  CAST(days_entry_payment - days_instalment AS DOUBLE) AS payment_delay,
  CAST(amt_payment / (amt_instalment + 0.000001) AS DOUBLE) AS payment_ratio,
  CAST(CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END AS TINYINT) AS late_flag,
  CAST(CASE WHEN amt_payment / (amt_instalment + 0.000001) < 0.9 THEN 1 ELSE 0 END AS TINYINT)
    AS underpay_flag
FROM installments_payments
"""


def card_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per card statement: balance over credit limit, guarded against zero."""
    cards = read_table(spark, root, "credit_card_balance")
    return with_utilization(cards).select("sk_id_prev", KEY, "months_balance", "utilization")


UTILIZATION_SQL = """
SELECT sk_id_prev, sk_id_curr, months_balance,
  CAST(amt_balance / (amt_credit_limit_actual + 0.000001) AS DOUBLE) AS utilization
FROM credit_card_balance
"""


def bureau_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly bureau status with a flag for days past due."""
    return bureau_balance_flagged(spark, root)


DELINQUENCY_FLAG_SQL = """
SELECT sk_id_bureau, months_balance, status,
  CAST(CASE WHEN status IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END AS TINYINT) AS bb_delinq_flag
FROM bureau_balance
"""


def applicant_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Age in years and its report band for each labelled applicant."""
    app = read_table(spark, root, "application_train")
    age = age_years("days_birth")
    return app.select(KEY, age.alias("age"), age_band(age).alias("age_bin"))


AGE_BAND_SQL = """
WITH a AS (SELECT sk_id_curr, -CAST(days_birth AS DOUBLE) / 365.25 AS age FROM application_train)
SELECT sk_id_curr, age,
  CASE WHEN age >= 18 AND age < 25 THEN '[18, 25)'
       WHEN age >= 25 AND age < 35 THEN '[25, 35)'
       WHEN age >= 35 AND age < 45 THEN '[35, 45)'
       WHEN age >= 45 AND age < 55 THEN '[45, 55)'
       WHEN age >= 55 AND age < 65 THEN '[55, 65)'
       WHEN age >= 65 AND age < 120 THEN '[65, 120)' END AS age_bin
FROM a
"""


def card_balance_float32(spark: SparkSession, root: str) -> DataFrame:
    """Card statements with every non-key number narrowed to a 32-bit float;
    infinite and overflowing values (such as 3.9e39) become NULL."""
    return narrow_block(read_table(spark, root, "credit_card_balance"), KEY)


def _f32(c: str) -> str:
    return (
        f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) AND abs(CAST({c} AS DOUBLE)) "
        f"<= 3.4028234663852886e38 THEN CAST({c} AS FLOAT) END AS {c}"
    )


FINITE_FLOAT32_SQL = f"""
SELECT {_f32('sk_id_prev')}, sk_id_curr, months_balance, {_f32('amt_balance')},
  {_f32('amt_credit_limit_actual')}, {_f32('amt_drawings_atm_current')},
  {_f32('amt_drawings_current')}, {_f32('amt_drawings_other_current')},
  {_f32('amt_drawings_pos_current')}, {_f32('cnt_drawings_atm_current')},
  {_f32('cnt_drawings_current')}, {_f32('cnt_drawings_other_current')},
  {_f32('cnt_drawings_pos_current')}, name_contract_status, {_f32('sk_dpd')}
FROM credit_card_balance
"""


def recent_card_statements(spark: SparkSession, root: str, window: int = 6) -> DataFrame:
    """Card statements of the last ``window`` months (offset text read as a
    number; rows after the snapshot kept)."""
    return recent_rows(read_table(spark, root, "credit_card_balance"), "months_balance", window)


RECENT_FILTER_SQL = """
SELECT sk_id_prev, sk_id_curr, TRY_CAST(trim(months_balance) AS DOUBLE) AS months_balance,
  amt_balance, amt_credit_limit_actual, amt_drawings_atm_current, amt_drawings_current,
  amt_drawings_other_current, amt_drawings_pos_current, cnt_drawings_atm_current,
  cnt_drawings_current, cnt_drawings_other_current, cnt_drawings_pos_current,
  name_contract_status, sk_dpd
FROM credit_card_balance
WHERE TRY_CAST(trim(months_balance) AS DOUBLE) >= -6
"""


# ---------------------------------------------------------------- rollups


def bureau_numeric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: count, mean, min, max and sum of every numeric bureau
    column (credit ids included)."""
    return aggregate_table(read_table(spark, root, "bureau"), KEY, "bureau", numeric_only=True)


NUMERIC_ROLLUP_SQL = f"""
SELECT sk_id_curr,
  {stats_select('bureau', BUREAU_NUMERIC_COLUMNS)}
FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""


def previous_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and category column of the previous applications, the
    share of rows holding each vocabulary value (NULL included)."""
    prev = read_table(spark, root, "previous_application").select(KEY, *PREVIOUS_CATEGORY_COLUMNS)
    return category_shares(prev, [KEY], PREVIOUS_CATEGORY_COLUMNS, prev)


def _shares_sql(source: str, key: str, columns: list[str], where: str = "TRUE") -> str:
    vocab = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, v AS value FROM "
        f"(SELECT DISTINCT CAST({c} AS VARCHAR) AS v FROM {source} WHERE {c} IS NOT NULL) "
        f"UNION ALL SELECT '{c}', NULL"
        for c in columns
    )
    rows = " UNION ALL ".join(
        f"SELECT {key}, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {source} "
        f"WHERE {key} IS NOT NULL AND {where}"
        for c in columns
    )
    return f"""
WITH vocab AS ({vocab}),
rows AS ({rows}),
tot AS (SELECT {key}, count(*) AS n FROM {source} WHERE {key} IS NOT NULL AND {where} GROUP BY 1),
cnt AS (SELECT {key}, column_name, value, count(*) AS c FROM rows GROUP BY ALL)
SELECT t.{key}, v.column_name, v.value, CAST(coalesce(c.c, 0) AS DOUBLE) / t.n AS share
FROM tot t CROSS JOIN vocab v
LEFT JOIN cnt c ON c.{key} = t.{key} AND c.column_name = v.column_name
  AND c.value IS NOT DISTINCT FROM v.value
"""


CATEGORY_SHARES_SQL = _shares_sql("previous_application", KEY, PREVIOUS_CATEGORY_COLUMNS)


def bureau_and_previous_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The ``bureau`` and ``prev`` blocks of every applicant with history in
    either table, side by side (one row per applicant)."""
    bureau = aggregate_table(read_table(spark, root, "bureau"), KEY, "bureau")
    prev = aggregate_table(read_table(spark, root, "previous_application"), KEY, "prev")
    return bureau.join(prev, on=KEY, how="full")


def instalment_behaviour_block(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: statistics of payment delay, ratio and the two flags."""
    return instalment_block(spark, root)


_INST2_EXPRS = {
    "payment_delay": "days_entry_payment - days_instalment",
    "payment_ratio": "amt_payment / (amt_instalment + 0.000001)",
    "late_flag": "CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END",
    "underpay_flag": "CASE WHEN amt_payment / (amt_instalment + 0.000001) < 0.9 THEN 1 ELSE 0 END",
}

INST2_BLOCK_SQL = f"""
SELECT sk_id_curr,
  {stats_select('inst2', INST2_COLUMNS, _INST2_EXPRS)}
FROM installments_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""


def bureau_balance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per bureau credit: statistics of its month offsets and delinquency flag."""
    return bureau_balance_block(spark, root)


_BB2_EXPRS = {
    "bb_delinq_flag": "CASE WHEN status IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END",
}

BUREAU_BALANCE_ROLLUP_SQL = f"""
SELECT sk_id_bureau,
  {stats_select('bb2', BB2_COLUMNS, _BB2_EXPRS)}
FROM bureau_balance WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau
"""


def bureau_balance_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per bureau credit, the share of its monthly rows in each status."""
    bb = read_projected(spark, table_path(root, "bureau_balance"), ["sk_id_bureau", "status"])
    shares = category_shares(bb, ["sk_id_bureau"], ["status"], bb)
    return shares.select("sk_id_bureau", F.col("value").alias("status"), "share")


BUREAU_STATUS_SHARES_SQL = (
    "SELECT sk_id_bureau, value AS status, share FROM ("
    + _shares_sql("bureau_balance", "sk_id_bureau", ["status"])
    + ")"
)


def bureau_applicant_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and monthly status: statistics, over its bureau credits, of the share of
    a credit's months in that status. Each credit with monthly rows weighs the same."""
    bb = read_projected(spark, table_path(root, "bureau_balance"), ["sk_id_bureau", "status"])
    bureau = read_projected(spark, table_path(root, "bureau"), ["sk_id_bureau", KEY])
    bureau = bureau.where(F.col(KEY).isNotNull())
    shares = category_shares(bb, ["sk_id_bureau"], ["status"], bb)
    found = bureau.join(shares, "sk_id_bureau").groupBy(KEY, F.col("value").alias("status")).agg(
        F.count("share").alias("value_count"), F.avg("share").alias("value_mean"),
        F.min("share").alias("value_min"), F.max("share").alias("value_max"),
        F.sum("share").alias("value_sum"),
    )
    # Applicants whose credits have no monthly rows get every status with a count of 0.
    statuses = bb.select("status").union(spark.createDataFrame([(None,)], "status string")).agg(
        F.sort_array(F.collect_set(F.struct("status"))).alias("statuses")
    )
    without = bureau.select(KEY).distinct().join(found.select(KEY).distinct(), KEY, "left_anti")
    nothing = F.lit(None).cast("double")
    empty = without.join(F.broadcast(statuses)).select(
        KEY, F.inline("statuses"), F.lit(0).cast("long").alias("value_count"),
        *[nothing.alias(f"value_{stat}") for stat in ("mean", "min", "max")],
        F.lit(0.0).alias("value_sum"),
    )
    return found.unionByName(empty)


BUREAU_APPLICANT_STATUS_SHARES_SQL = f"""
WITH shares AS ({BUREAU_STATUS_SHARES_SQL}),
vocab AS (SELECT DISTINCT status FROM bureau_balance UNION SELECT NULL),
owners AS (SELECT DISTINCT sk_id_curr FROM bureau WHERE sk_id_curr IS NOT NULL),
found AS (SELECT b.sk_id_curr, s.status, s.share FROM bureau b JOIN shares s USING (sk_id_bureau))
SELECT o.sk_id_curr, v.status, count(f.share) AS value_count, avg(f.share) AS value_mean,
  min(f.share) AS value_min, max(f.share) AS value_max, coalesce(sum(f.share), 0) AS value_sum
FROM owners o CROSS JOIN vocab v
LEFT JOIN found f ON f.sk_id_curr = o.sk_id_curr AND f.status IS NOT DISTINCT FROM v.status
GROUP BY ALL
"""


def bureau_status_migration(spark: SparkSession, root: str) -> DataFrame:
    """Roll rates: how often credits move from one monthly status to another within a month,
    and the share of all moves out of the earlier status."""
    columns = ["sk_id_bureau", "months_balance", "status"]
    months = read_projected(spark, table_path(root, "bureau_balance"), columns).distinct()
    later = months.select(
        "sk_id_bureau", (F.col("months_balance") - 1).alias("months_balance"),
        F.col("status").alias("to_status"),
    )
    moves = months.join(later, ["sk_id_bureau", "months_balance"])
    counts = moves.groupBy(F.col("status").alias("from_status"), "to_status").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", F.col("n") / total)


BUREAU_STATUS_MIGRATION_SQL = """
WITH m AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_balance),
moves AS (SELECT a.status AS from_status, b.status AS to_status FROM m a JOIN m b
          ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1)
SELECT from_status, to_status, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves GROUP BY from_status, to_status
"""


def bureau_with_balance_block(spark: SparkSession, root: str) -> DataFrame:
    """Each bureau credit row with its monthly-balance statistics attached."""
    bureau = read_table(spark, root, "bureau")
    return bureau.join(bureau_balance_block(spark, root), on="sk_id_bureau", how="left").select(
        *bureau.columns,
        *[f"bb2__{c}__{s}" for c in BB2_COLUMNS for s in ("count", "mean", "min", "max", "sum")],
    )


ENRICH_CHILD_SQL = f"""
WITH bb AS ({BUREAU_BALANCE_ROLLUP_SQL})
SELECT b.*, {", ".join(f"bb.bb2__{c}__{s}" for c in BB2_COLUMNS
                       for s in ("count", "mean", "min", "max", "sum"))}
FROM bureau b LEFT JOIN bb USING (sk_id_bureau)
"""

_BB2_FLAT = [f"bb2__{c}__{s}" for c in BB2_COLUMNS for s in ("count", "mean", "min", "max", "sum")]


def bureau_two_level_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statuses rolled up to each credit, then credits up to each
    applicant: one row per applicant and source column."""
    enriched = bureau_with_balance_block(spark, root)
    numeric, _ = column_roles(enriched, KEY)
    block = aggregate_table(enriched, KEY, "bureau3", numeric_only=True)
    entries = [({"source_column": c}, numeric_stat_names("bureau3", c)) for c in numeric]
    return stats_long(block, KEY, entries)


TWO_LEVEL_ROLLUP_SQL = f"""
WITH e AS ({ENRICH_CHILD_SQL}),
l AS ({long_union('e', 'sk_id_curr', BUREAU_NUMERIC_COLUMNS + _BB2_FLAT)})
SELECT sk_id_curr, source_column,
  count(v) AS value_count, avg(v) AS value_mean, min(v) AS value_min, max(v) AS value_max,
  coalesce(sum(v), 0) AS value_sum
FROM l WHERE sk_id_curr IS NOT NULL GROUP BY ALL
"""


def pos_recent_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, window (6 and 12 months) and numeric column: statistics
    of the point-of-sale snapshots in that window."""
    numeric = [c for c in POS_COLUMNS if c not in (KEY, "name_contract_status")]
    pos = read_projected(spark, table_path(root, "pos_cash_balance"), [KEY, *numeric])
    block = recent_rollup(pos, KEY, "months_balance", "pos", WINDOWS)
    entries = [
        ({"window_months": w, "source_column": c}, numeric_stat_names(f"pos_last{w}", c))
        for w in WINDOWS
        for c in numeric
    ]
    return stats_long(block, KEY, entries)


def _recent_long_sql(source: str, columns: list[str], time_expr: str,
                     exprs: dict[str, str] | None = None) -> str:
    return f"""
WITH b AS (SELECT *, {time_expr} AS t FROM {source}
           WHERE sk_id_curr IS NOT NULL AND {time_expr} >= -12),
keys AS (SELECT DISTINCT sk_id_curr FROM b),
w AS (SELECT 6 AS window_months UNION ALL SELECT 12),
cols AS ({" UNION ALL ".join(f"SELECT '{c}' AS source_column" for c in columns)}),
l AS ({long_union('b', 'sk_id_curr', columns, exprs, extra='t')}),
agg AS (SELECT l.sk_id_curr, w.window_months, l.source_column,
          count(v) AS c, avg(v) AS m, min(v) AS mn, max(v) AS mx, coalesce(sum(v), 0) AS s
        FROM l JOIN w ON l.t >= -w.window_months GROUP BY ALL)
SELECT k.sk_id_curr, w.window_months, cols.source_column,
  a.c AS value_count, a.m AS value_mean, a.mn AS value_min, a.mx AS value_max,
  CAST(a.s AS DOUBLE) AS value_sum
FROM keys k CROSS JOIN w CROSS JOIN cols
LEFT JOIN agg a ON a.sk_id_curr = k.sk_id_curr AND a.window_months = w.window_months
  AND a.source_column = cols.source_column
"""


_POS_NUMERIC = ["sk_id_prev", "months_balance", "cnt_instalment", "cnt_instalment_future",
                "sk_dpd", "sk_dpd_def"]

RECENT_ROLLUP_SQL = _recent_long_sql(
    "pos_cash_balance", _POS_NUMERIC, "CAST(months_balance AS DOUBLE)"
)


def pos_recent_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per window and applicant, the share of recent point-of-sale snapshots
    in each contract status (vocabulary from the whole table)."""
    pos = read_projected(
        spark, table_path(root, "pos_cash_balance"), [KEY, "months_balance", "name_contract_status"]
    )
    windows = F.filter(F.array(*map(F.lit, WINDOWS)), lambda w: F.col("months_balance") >= -w)
    recent = pos.where(F.col("months_balance") >= -max(WINDOWS)).withColumn(
        "window_months", F.explode(windows)
    )
    shares = category_shares(recent, ["window_months", KEY], ["name_contract_status"], pos)
    return shares.select("window_months", KEY, F.col("value").alias("status"), "share")


POS_STATUS_RECENT_SHARES_SQL = " UNION ALL ".join(
    f"SELECT {w} AS window_months, sk_id_curr, value AS status, share FROM ("
    + _shares_sql("pos_cash_balance", KEY, ["name_contract_status"], f"months_balance >= -{w}")
    + ")"
    for w in WINDOWS
)


def card_recent_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, window and column: statistics of card statements (with
    utilization) in the last 6 and 12 months."""
    block = card_recent_block(spark, root)
    numeric = [c for c in CARD_COLUMNS if c != KEY] + ["utilization"]
    entries = [
        ({"window_months": w, "source_column": c}, numeric_stat_names(f"cc_last{w}", c))
        for w in WINDOWS
        for c in numeric
    ]
    return stats_long(block, KEY, entries)


_CARD_NUMERIC = [c for c in CARD_COLUMNS if c != KEY] + ["utilization"]

CC_RECENT_BLOCK_SQL = _recent_long_sql(
    "credit_card_balance",
    _CARD_NUMERIC,
    "TRY_CAST(trim(months_balance) AS DOUBLE)",
    {
        "months_balance": "TRY_CAST(trim(months_balance) AS DOUBLE)",
        "utilization": "amt_balance / (amt_credit_limit_actual + 0.000001)",
    },
)


def applicants_with_instalment_block(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled applicant with its ``inst2`` block attached as 32-bit
    floats (NULL throughout for applicants without instalments)."""
    app = read_table(spark, root, "application_train").select(KEY, "target")
    return attach_features(app, [instalment_block(spark, root)], KEY)


ATTACH_FEATURES_SQL = f"""
WITH b AS ({INST2_BLOCK_SQL})
SELECT a.sk_id_curr, a.target,
  {", ".join(f"CAST(b.inst2__{c}__{s} AS FLOAT) AS inst2__{c}__{s}"
             for c in INST2_COLUMNS for s in ("count", "mean", "min", "max", "sum"))}
FROM application_train a LEFT JOIN b USING (sk_id_curr)
"""
