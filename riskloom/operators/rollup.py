"""Per-key rollups of history tables into feature blocks.

A history table (many rows per applicant or per credit) becomes one row per
key: for every numeric column its count, mean, min, max and sum, and for every
text column the share of the key's rows holding each value, plus the share
holding NULL. Column roles come from the schema, so a block's width depends on
the data only through the category vocabularies, which are fitted in a small
separate job first (or passed in) because Spark needs the schema up front.

Every statistic is algebraic, so one ``groupBy(key).agg(...)`` runs as a
partial aggregate in each task followed by one shuffle of at most one row per
key per task: a key that owns a third of all rows costs no more than any other.

Rules:

* ``count`` counts non-NULL values; ``mean``, ``min``, ``max`` ignore NULLs;
  ``sum`` of a group with no values is 0, not NULL.
* Shares divide by all of the key's rows and add to 1 per source column; the
  NULL share column exists even when nothing is NULL.
* Rows with a NULL key are dropped; NaN counts as missing.
* Other id columns are summarised like any number unless excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.expressions import named, sql_string, time_number

STATS = ("count", "mean", "min", "max", "sum")


def column_roles(
    df: DataFrame, keys: str | Sequence[str], exclude: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Split non-key columns into numeric and categorical, in input order.

    Text and boolean columns are categorical; all numeric types are numeric.
    Dates, timestamps and nested values are refused: turn them into numeric
    offsets, or exclude them.
    """
    keys = {keys} if isinstance(keys, str) else set(keys)
    skip = keys | set(exclude)
    numeric, categorical = [], []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        dtype = field.dataType
        if isinstance(dtype, (T.StringType, T.BooleanType)):
            categorical.append(field.name)
        elif isinstance(dtype, T.NumericType):
            numeric.append(field.name)
        else:
            raise TypeError(
                f"column {field.name} has type {dtype.simpleString()}; "
                "roll up numbers and text only"
            )
    return numeric, categorical


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-NULL values of each column, in one small job.

    Values are compared exactly (case, spaces and accents matter) and sorted
    by code point. Each task first reduces its rows to distinct pairs, so only
    vocabulary-sized data is shuffled and collected. Blocks get a column per value;
    for shares of columns with very many values use :func:`category_shares`.
    """
    columns = list(columns)
    if not columns:
        return {}
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                for c in columns
            ]
        )
    ).alias("p")
    distinct = (
        df.select(pairs).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    )
    rows = distinct.collect()
    vocab: dict[str, list] = {c: [] for c in columns}
    for row in rows:
        vocab[row["c"]].append(row["v"])
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        values = sorted(vocab[c])
        if isinstance(types[c], T.BooleanType):
            values = sorted(v == "true" for v in values)
        vocab[c] = values
    return vocab


# Wide blocks have hundreds of expressions; they are written as SQL text and
# parsed once each, which is far cheaper to build than chained Column calls.
STAT_SQL = {
    "count": "count({x})",
    "mean": "avg({x})",
    "min": "min({x})",
    "max": "max({x})",
    "sum": "coalesce(sum({x}), 0D)",
}


def _numeric_input(df: DataFrame, c: str) -> str:
    """SQL text of a numeric column as a double, NaN read as NULL."""
    x = f"CAST({_q(c)} AS DOUBLE)"
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        x = f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
    return x


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return sql_string(v)


def share_columns(c: str, values: Sequence) -> list[tuple[str, str]]:
    """(name suffix, SQL indicator) for each vocabulary value and for NULL.

    The NULL share is always ``{c}_nan``. Spark ignores case in column names and gives dots
    a meaning, so dots become ``_`` and a name equal to an earlier one but for case gets a
    number."""
    taken = {f"{c}_nan".lower()}
    out = []
    for v in values:
        base = name = f"{c}_{v}".replace(".", "_")
        number = 0
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        out.append((name, f"CASE WHEN {_q(c)} = {_sql_literal(v)} THEN 1D ELSE 0D END"))
    out.append((f"{c}_nan", f"CASE WHEN {_q(c)} IS NULL THEN 1D ELSE 0D END"))
    return out


# Buckets of keys that the join of shares with their vocabulary is spread over.
SHARE_BUCKETS = 256


def category_shares(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], vocabulary_rows: DataFrame
) -> DataFrame:
    """``keys, column_name, value, share``: how the rows of each key divide over the values
    of each column, one row per value of the column in ``vocabulary_rows`` and one for NULL.

    Values stay data and never become column names, so they may differ by case only and be
    any number. Rows are counted per key and value with partial sums before the shuffle; a
    key then holds at most one count per distinct value it has.
    """

    def pairs(df: DataFrame, kept: Sequence[str]) -> DataFrame:
        entry = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        return df.select(*kept, F.inline(F.array(*entry)))

    # NULL cannot be a map key; "=" before every real value tells it from the NULL entry.
    tagged = F.coalesce(F.concat(F.lit("="), F.col("value")), F.lit("")).alias("tagged")
    vocabulary = (
        pairs(vocabulary_rows, []).select("column_name", tagged).groupBy("column_name")
        .agg(F.collect_set("tagged").alias("found"))
        .select("column_name", F.array_union("found", F.array(F.lit(""))).alias("entries"))
    )
    known = F.col(keys[0]).isNotNull()
    for key in keys[1:]:
        known &= F.col(key).isNotNull()
    counts = (
        pairs(rows.where(known), keys).select(*keys, "column_name", tagged)
        .groupBy(*keys, "column_name", "tagged").count()
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("count").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("tagged", "count"))).alias("counts"),
        )
    )
    share = F.coalesce(F.try_element_at("counts", F.col("entry")), F.lit(0)).cast("double") / F.col("total")
    return (
        counts.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(SHARE_BUCKETS)))
        .join(vocabulary.withColumn("__bucket", F.explode(F.sequence(F.lit(0), F.lit(SHARE_BUCKETS - 1)))),
              ["column_name", "__bucket"])
        .select(*keys, "column_name", "total", "counts", F.explode("entries").alias("entry"))
        .select(
            *keys, "column_name",
            F.when(F.col("entry") != "", F.substring("entry", 2, 2**31 - 1)).alias("value"),
            share.alias("share"),
        )
    )


def aggregate_table(
    df: DataFrame,
    key: str,
    prefix: str,
    vocabulary: dict[str, list] | None = None,
    exclude: Iterable[str] = (),
    numeric_only: bool = False,
) -> DataFrame:
    """One row per key: ``{prefix}__{col}__{stat}`` for numeric columns, then
    ``{prefix}__{col}_{value}__mean`` shares for categorical columns (values
    sorted, ``{col}_nan`` last)."""
    numeric, categorical = column_roles(df, key, exclude)
    if numeric_only:
        categorical = []
    if vocabulary is None:
        vocabulary = fit_vocabulary(df, categorical)
    aggs = []
    for c in numeric:
        x = _numeric_input(df, c)
        for stat, sql in STAT_SQL.items():
            aggs.append(named(sql.format(x=x), f"{prefix}__{c}__{stat}"))
    for c in categorical:
        for suffix, indicator in share_columns(c, vocabulary.get(c, [])):
            aggs.append(named(f"avg({indicator})", f"{prefix}__{suffix}__mean"))
    if not aggs:
        return df.where(F.col(key).isNotNull()).select(key).distinct()
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def recent_rollup(
    df: DataFrame,
    key: str,
    time_col: str,
    prefix: str,
    windows: Sequence[int] = (6, 12),
    vocabulary: dict[str, list] | None = None,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Rollups of the rows within the last ``w`` periods, for every ``w`` at
    once, as ``{prefix}_last{w}__{col}__{stat}``.

    A row is in window ``w`` when its time offset (text is trimmed and read as
    a number; unreadable gives NULL) is at least ``-w``; there is no upper
    bound. Keys are those with a row in the widest window. A key with no row
    in a narrower window gets NULL for every statistic of that window, counts
    and sums included, exactly as if that window's block had been left-joined.

    All windows share one scan and one shuffle: each statistic is a
    conditional aggregate over the widest window's rows. Category vocabularies
    are fitted on the whole table before filtering.
    """
    windows = sorted(set(int(w) for w in windows))
    numeric, categorical = column_roles(df, key, exclude)
    if time_col in categorical:
        # A text time column is summarised as the number it is read as.
        categorical = [c for c in categorical if c != time_col]
        numeric = [c for c in df.columns if c in numeric or c == time_col]
    if vocabulary is None:
        vocabulary = fit_vocabulary(df, categorical)
    t = "__t"
    base = df.withColumn(t, time_number(df, time_col)).where(
        F.col(key).isNotNull() & (F.col(t) >= F.lit(-float(windows[-1])))
    )
    inputs = {c: (t if c == time_col else _numeric_input(df, c)) for c in numeric}
    aggs, finals = [], []
    for w in windows:
        in_w = f"{t} >= {-float(w)}D"
        rows_w = f"__rows{w}"
        aggs.append(named(f"sum(CASE WHEN {in_w} THEN 1 ELSE 0 END)", rows_w))
        p = f"{prefix}_last{w}"
        for c in numeric:
            x = f"CASE WHEN {in_w} THEN {inputs[c]} END"
            for stat, sql in STAT_SQL.items():
                name = f"{p}__{c}__{stat}"
                aggs.append(named(sql.format(x=x), name))
                finals.append(named(f"CASE WHEN {rows_w} > 0 THEN {_q(name)} END", name))
        for c in categorical:
            for suffix, indicator in share_columns(c, vocabulary.get(c, [])):
                name = f"{p}__{suffix}__mean"
                aggs.append(named(f"sum(CASE WHEN {in_w} THEN {indicator} END)", name))
                finals.append(named(f"try_divide({_q(name)}, {rows_w})", name))
    return base.groupBy(key).agg(*aggs).select(key, *finals)


def enrich_child(child: DataFrame, child_block: DataFrame, child_key: str) -> DataFrame:
    """Left-join a per-child rollup onto the child rows (one row per child row)."""
    return child.join(child_block, on=child_key, how="left")


def two_level_rollup(
    child: DataFrame,
    grandchild: DataFrame,
    child_key: str,
    entity_key: str,
    child_prefix: str,
    entity_prefix: str,
    child_vocabulary: dict[str, list] | None = None,
    grandchild_vocabulary: dict[str, list] | None = None,
) -> DataFrame:
    """Statistics of statistics: roll the grandchild rows up to each child,
    attach them to the child rows, and roll those up to each entity.

    Each child weighs the same however many rows it has (the mean of means is
    unweighted); children without grandchildren add nothing to the nested
    statistics. Nested names read ``{entity}__{child}__{col}__{stat}__{stat}``.
    """
    block = aggregate_table(grandchild, child_key, child_prefix, grandchild_vocabulary)
    if child_vocabulary is None:
        # The attached block is all numeric, so the text vocabularies are the
        # child table's own; fitting them there avoids running the join.
        child_vocabulary = fit_vocabulary(child, column_roles(child, [entity_key, child_key])[1])
    enriched = enrich_child(child, block, child_key)
    return aggregate_table(enriched, entity_key, entity_prefix, child_vocabulary)


def numeric_stat_names(prefix: str, column: str) -> dict[str, str]:
    return {s: f"{prefix}__{column}__{s}" for s in STATS}


def _label(name: str, value) -> Column:
    lit = F.lit(value) if value is not None else F.lit(None).cast("string")
    return lit.alias(name)


def stats_long(
    block: DataFrame,
    key: str | Sequence[str],
    entries: Sequence[tuple[dict, dict[str, str]]],
) -> DataFrame:
    """Reshape wide statistic columns into one row per entry.

    ``entries`` pairs the literal identifying columns of an output row (for
    example ``{"window_months": 6, "source_column": "amt_balance"}``) with the
    wide column holding each of the five statistics. The reshaping runs after
    the aggregation, on one row per key, so it never multiplies input rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    structs = []
    for labels, names in entries:
        fields = [_label(k, v) for k, v in labels.items()]
        fields += [
            F.col(names["count"]).cast("bigint").alias("value_count"),
            F.col(names["mean"]).cast("double").alias("value_mean"),
            F.col(names["min"]).cast("double").alias("value_min"),
            F.col(names["max"]).cast("double").alias("value_max"),
            F.col(names["sum"]).cast("double").alias("value_sum"),
        ]
        structs.append(F.struct(*fields))
    return block.select(*keys, F.inline(F.array(*structs)))
