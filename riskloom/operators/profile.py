"""Profiling a table to choose compact column types.

One aggregate pass computes, per column, the range of integers, whether
doubles survive a round trip through 32-bit floats, and exact distinct counts
of text columns; the chosen types can then be applied with ``cast``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer types from narrowest to widest, with their value ranges.
INTEGER_TYPES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
# Largest absolute error allowed when narrowing doubles to 32-bit floats.
FLOAT_TOLERANCE = 0.0005
# Text columns with at most this many distinct values (NULL counts) are categorical.
CATEGORY_THRESHOLD = 200

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def profile_schema(df: DataFrame, category_threshold: int = CATEGORY_THRESHOLD) -> DataFrame:
    """``column_name, source_type, narrow_type, is_categorical, n_distinct``
    for every column of ``df``, from a single aggregate job."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, _INTEGRAL):
            aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}")]
        elif isinstance(f.dataType, _FRACTIONAL):
            x = F.when(~F.isnan(c), c.cast("double"))
            as_float = x.cast("float")
            finite = ~F.isnan(as_float) & (F.abs(as_float) != F.lit(float("inf")))
            err = F.abs(as_float.cast("double") - x)
            bad = F.when(x.isNotNull() & (~finite | (err > F.lit(FLOAT_TOLERANCE))), 1)
            aggs += [F.count(x).alias(f"nn{i}"), F.count(bad).alias(f"bad{i}")]
        elif isinstance(f.dataType, T.StringType):
            aggs += [
                F.count_distinct(c).alias(f"nd{i}"),
                F.max(F.when(c.isNull(), 1).otherwise(0)).alias(f"hn{i}"),
            ]
    row = df.agg(*aggs).first() if aggs else None
    out = []
    for i, f in enumerate(df.schema.fields):
        source = f.dataType.simpleString()
        narrow, categorical, distinct = source, False, None
        if isinstance(f.dataType, _INTEGRAL):
            lo, hi = row[f"mn{i}"], row[f"mx{i}"]
            if lo is not None:
                narrow = next(name for name, a, b in INTEGER_TYPES if a <= lo and hi <= b)
        elif isinstance(f.dataType, _FRACTIONAL):
            if row[f"nn{i}"] and row[f"bad{i}"] == 0:
                narrow = "float"
            elif row[f"nn{i}"]:
                narrow = "double"
        elif isinstance(f.dataType, T.StringType):
            distinct = int(row[f"nd{i}"]) + int(row[f"hn{i}"] or 0)
            categorical = distinct <= category_threshold
        out.append((f.name, source, narrow, categorical, distinct))
    return df.sparkSession.createDataFrame(
        out,
        "column_name string, source_type string, narrow_type string, "
        "is_categorical boolean, n_distinct bigint",
    )


def compact(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast every column to the narrow type its profile chose."""
    types = {r["column_name"]: r["narrow_type"] for r in profile.collect()}
    return df.select(*[F.col(c).cast(types.get(c, df.schema[c].dataType.simpleString())).alias(c)
                       for c in df.columns])
