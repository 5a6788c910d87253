"""Small builders for the DuckDB expected-result queries kept beside each job.

These queries state what a job returns in plain SQL over the raw
tables; tests run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

STATS_SQL = (
    ("count", "count({v})"),
    ("mean", "avg({v})"),
    ("min", "min({v})"),
    ("max", "max({v})"),
    ("sum", "coalesce(sum({v}), 0)"),
)


def stats_select(prefix: str, columns: list[str], exprs: dict[str, str] | None = None) -> str:
    """``count/avg/min/max/sum`` select items named ``{prefix}__{col}__{stat}``."""
    exprs = exprs or {}
    items = []
    for c in columns:
        v = f"CAST({exprs.get(c, c)} AS DOUBLE)"
        for stat, pattern in STATS_SQL:
            cast = "BIGINT" if stat == "count" else "DOUBLE"
            items.append(f"CAST({pattern.format(v=v)} AS {cast}) AS {prefix}__{c}__{stat}")
    return ",\n  ".join(items)


def long_union(source: str, key: str, columns: list[str], exprs: dict[str, str] | None = None,
               extra: str = "") -> str:
    """One row per (source row, column): ``key, [extra,] source_column, v``."""
    exprs = exprs or {}
    parts = []
    for c in columns:
        parts.append(
            f"SELECT {key},{' ' + extra + ',' if extra else ''} '{c}' AS source_column, "
            f"CAST({exprs.get(c, c)} AS DOUBLE) AS v FROM {source}"
        )
    return "\n  UNION ALL ".join(parts)


def values_list(name: str, values: list) -> str:
    rows = ", ".join(f"({v!r})" if isinstance(v, str) else f"({v})" for v in values)
    return f"(VALUES {rows}) AS {name}"
