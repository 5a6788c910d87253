"""Column expressions shared by the feature, encoding and evaluation jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Guard added to a denominator so a zero due amount or credit limit gives a
# very large ratio instead of a missing one.
RATIO_GUARD = 0.000001

# Bureau monthly statuses that mean days past due (buckets 1 to 5).
DELINQUENT_STATUSES = ["1", "2", "3", "4", "5"]

# Age band edges in years, each band closed on the left and open on the right.
AGE_BAND_EDGES = [18, 25, 35, 45, 55, 65, 120]

# Day value that stands for "not applicable" in day-offset columns.
NOT_APPLICABLE_DAY = 365243


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number and lets it
    poison sums, so missing values are kept as NULL only."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and for +/- infinity, the value otherwise."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value) -> str:
    """A text value as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(sql: str, name: str) -> Column:
    """A column from SQL text, named in the same call."""
    return F.expr(f"{sql} AS {quoted(name)}")


def float32_sql(sql: str) -> str:
    """SQL text of ``to_float32`` applied to the SQL expression ``sql``."""
    x = f"CAST({sql} AS FLOAT)"
    return f"CASE WHEN isnan({x}) OR abs({x}) = CAST('Infinity' AS FLOAT) THEN NULL ELSE {x} END"


def to_float32(c: str | Column) -> Column:
    """Round to a 32-bit float; values that overflow (or are already infinite
    or NaN) become NULL. Casting first and clearing after is what turns a
    3.9e39 balance into a missing value.

    Given a column name, the expression is built from SQL text in one call,
    which keeps very wide projections cheap to construct."""
    if isinstance(c, str):
        return F.expr(float32_sql(quoted(c)))
    return finite_or_null(c.cast(T.FloatType()))


def guarded_ratio(num: str | Column, den: str | Column, guard: float = RATIO_GUARD) -> Column:
    """``num / (den + guard)`` in double precision; NULL if an input is NULL."""
    den_g = col_of(den).cast("double") + F.lit(guard)
    return F.try_divide(col_of(num).cast("double"), den_g)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown (NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast(T.ByteType())


def payment_delay(paid_day: str | Column, due_day: str | Column) -> Column:
    return col_of(paid_day).cast("double") - col_of(due_day).cast("double")


def payment_ratio(paid_amount: str | Column, due_amount: str | Column) -> Column:
    return guarded_ratio(paid_amount, due_amount)


def late_flag(delay: str | Column) -> Column:
    return flag(col_of(delay) > 0)


def underpay_flag(ratio: str | Column, threshold: float = 0.9) -> Column:
    return flag(col_of(ratio) < threshold)


def utilization(balance: str | Column, limit: str | Column) -> Column:
    return guarded_ratio(balance, limit)


def delinquency_flag(status: str | Column) -> Column:
    return flag(col_of(status).isin(DELINQUENT_STATUSES))


def age_years(days_birth: str | Column) -> Column:
    return -col_of(days_birth).cast("double") / F.lit(365.25)


def age_band(age: str | Column, edges: list[int] = AGE_BAND_EDGES) -> Column:
    """Label ``[lo, hi)`` of the band holding ``age``; NULL outside the edges."""
    age = col_of(age)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (age >= F.lit(lo)) & (age < F.lit(hi))
        label = F.lit(f"[{lo}, {hi})")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


# Casts also accept words such as NaN and type suffixes such as 3d; a month is digits.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def month_number(c: str | Column, numeric: bool = False) -> Column:
    """A month offset read as a number: text is trimmed and parsed as a
    decimal; unreadable text and NULL give NULL. A column already numeric
    (``numeric=True``) is only widened, so a range filter on it still
    reaches the Parquet scan."""
    if numeric:
        return col_of(c).cast("double")
    text = F.trim(col_of(c).cast("string"))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def time_number(df, c: str) -> Column:
    """``month_number`` of column ``c`` of ``df``, chosen by its type."""
    return month_number(c, isinstance(df.schema[c].dataType, T.NumericType))
