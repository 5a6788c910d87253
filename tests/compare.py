"""Comparing a Spark result with a DuckDB expected-result query, order-free."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e15 else float(f"{v:.{digits}e}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 6, rel: float = 1e-9):
    """Same multiset of rows; doubles compared with a relative tolerance."""
    columns = list(spark_df.columns)
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    left = spark_df.toPandas()
    a = sorted(rows_of(left, columns, 12), key=_key)
    b = sorted(rows_of(duck_pdf, columns, 12), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=10 ** -digits), (c, ra, rb)
            else:
                assert va == vb, (c, ra, rb)
