"""Row-level derivations on history tables (narrow projections, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import (
    delinquency_flag,
    late_flag,
    payment_delay,
    payment_ratio,
    time_number,
    underpay_flag,
    utilization,
)


def payment_behaviour(
    instalments: DataFrame,
    key: str = "sk_id_curr",
    paid_day: str = "days_entry_payment",
    due_day: str = "days_instalment",
    paid_amount: str = "amt_payment",
    due_amount: str = "amt_instalment",
) -> DataFrame:
    """Per instalment row: delay in days, paid-to-due ratio, late and
    underpaid flags. A missing payment is neither late nor underpaid."""
    delay = payment_delay(paid_day, due_day)
    ratio = payment_ratio(paid_amount, due_amount)
    return instalments.select(
        key,
        delay.alias("payment_delay"),
        ratio.alias("payment_ratio"),
        late_flag(delay).alias("late_flag"),
        underpay_flag(ratio).alias("underpay_flag"),
    )


def with_utilization(
    cards: DataFrame,
    balance: str = "amt_balance",
    limit: str = "amt_credit_limit_actual",
    name: str = "utilization",
) -> DataFrame:
    """Adds ``balance / (limit + 1e-6)`` when both columns exist."""
    if balance in cards.columns and limit in cards.columns:
        return cards.withColumn(name, utilization(balance, limit))
    return cards


def with_delinquency_flag(
    balances: DataFrame, status: str = "status", name: str = "bb_delinq_flag"
) -> DataFrame:
    return balances.withColumn(name, delinquency_flag(status))


def recent_rows(df: DataFrame, time_col: str, window: int) -> DataFrame:
    """Rows whose time offset, read as a number, is at least ``-window``.

    Text offsets are trimmed and parsed; unreadable ones and NULL drop out.
    There is no upper bound, so rows booked after the snapshot stay.
    """
    return df.withColumn(time_col, time_number(df, time_col)).where(
        F.col(time_col) >= F.lit(-float(window))
    )
