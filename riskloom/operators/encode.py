"""Turning applicant rows into model matrices.

Train and test rows are stacked with a ``split`` tag and encoded together, so
one category value gets one code (or one indicator column) in both splits.
Vocabularies are fitted once by a small distinct job; the encoding itself is
a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.expressions import float32_sql, named, quoted, sql_string, to_float32
from riskloom.functions.names import unique_clean_names
from riskloom.operators.ordered import ranked_values
from riskloom.operators.rollup import fit_vocabulary


def union_splits(
    train: DataFrame, test: DataFrame, split_col: str = "split"
) -> DataFrame:
    """All rows of both tables matched by column name, train's columns first,
    plus ``split`` ('train' / 'test'). Filtering ``split`` gives each back."""
    tagged_train = train.withColumn(split_col, F.lit("train"))
    tagged_test = test.withColumn(split_col, F.lit("test"))
    out = tagged_train.unionByName(tagged_test, allowMissingColumns=True)
    order = [c for c in train.columns] + [c for c in test.columns if c not in train.columns]
    return out.select(*order, split_col)


def align_schema(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows with exactly train's columns, order and types; columns
    missing from test are typed NULLs, extra test columns are dropped."""
    cols = []
    for field in train.schema.fields:
        if field.name in test.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return test.select(*cols)


def prepare_base(
    train: DataFrame, test: DataFrame, key: str = "sk_id_curr", target: str = "target"
) -> DataFrame:
    """Both tables stacked with ``split`` and an integer ``label`` (NULL for
    test), keeping only the columns the two tables share, so the target
    never becomes a feature."""
    shared = [c for c in train.columns if c in test.columns and c not in (key, target)]
    tr = train.select(
        key, F.lit("train").alias("split"), F.col(target).cast("int").alias("label"), *shared
    )
    te = test.select(
        key, F.lit("test").alias("split"), F.lit(None).cast("int").alias("label"), *shared
    )
    return tr.unionByName(te)


def _string_columns(df: DataFrame, skip: Sequence[str]) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, T.StringType)
    ]


def code_expression(c: str, values: Sequence[str]) -> Column:
    """0-based position of the value among ``values`` (sorted by code point);
    NULL and unseen values give -1."""
    if not values:
        return F.lit(-1.0).cast("float")
    pairs = ", ".join(f"{sql_string(v)}, {i}" for i, v in enumerate(values))
    return F.expr(f"CAST(coalesce(element_at(map({pairs}), {quoted(c)}), -1) AS FLOAT)")


# Vocabularies up to this size are looked up in a literal map, whose cost per row grows
# with it; larger ones are joined as a table.
LITERAL_VALUES = 200


def _with_codes(df: DataFrame, c: str, ranked: DataFrame, code: str) -> DataFrame:
    """``df`` with the position of each value of ``c`` as ``code``, from a table of ``value``
    and ``rank``."""
    ranked = ranked.select(F.col("value").alias(f"{code}_value"), F.col("rank").cast("float").alias(code))
    return df.join(ranked, df[quoted(c)] == ranked[f"{code}_value"], "left").drop(f"{code}_value")


def _ranked_tables(
    df: DataFrame, strings: Sequence[str], vocabulary: dict[str, list] | None
) -> tuple[dict[str, list], dict[str, DataFrame]]:
    """Vocabularies for literal maps, and ranked tables of the columns with more values.

    Without a given ``vocabulary``, values of a column with many never reach the driver."""
    if vocabulary is None:
        row = df.agg(*[F.approx_count_distinct(quoted(c)).alias(f"n{n}") for n, c in enumerate(strings)]).first() if strings else ()
        large = [c for c, n in zip(strings, row) if n > LITERAL_VALUES]
        small = fit_vocabulary(df, [c for c in strings if c not in large])
        return small, {c: ranked_values(df.select(F.col(quoted(c)).alias("value")), "value", "rank") for c in large}
    tables = {
        c: df.sparkSession.createDataFrame(list(zip(vocabulary[c], range(len(vocabulary[c])))), "value string, rank int")
        for c in strings if len(vocabulary[c]) > LITERAL_VALUES
    }
    return vocabulary, tables


def numeric_matrix(
    df: DataFrame,
    keep: Sequence[str] = ("sk_id_curr", "split", "label"),
    vocabulary: dict[str, list] | None = None,
) -> tuple[DataFrame, list[str]]:
    """All-numeric model matrix: numbers as 32-bit floats (infinite or
    overflowing values NULL), text as sorted integer codes (NULL is -1),
    feature names cleaned and made unique ignoring case.

    ``keep`` columns (ids, split, label) pass through unchanged and are not
    features. Returns the matrix and its feature names.
    """
    keep = [c for c in keep if c in df.columns]
    strings = _string_columns(df, keep)
    vocabulary, ranked = _ranked_tables(df, strings, vocabulary)
    types = {f.name: f.dataType for f in df.schema.fields}
    features = [c for c in df.columns if c not in keep]
    names = unique_clean_names(features)
    cols = [F.col(c) for c in keep]
    for number, (c, name) in enumerate(zip(features, names)):
        if c in ranked:
            code = f"__code{number}"
            df = _with_codes(df, c, ranked[c], code)
            cols.append(F.coalesce(code, F.lit(-1.0)).cast("float").alias(name))
        elif c in strings:
            cols.append(code_expression(c, vocabulary[c]).alias(name))
        elif isinstance(types[c], (T.NumericType, T.BooleanType)):
            cols.append(named(float32_sql(quoted(c)), name))
        else:
            raise TypeError(f"column {c} is neither numeric nor text")
    return df.select(*cols), names


def one_hot_names(vocabulary: dict[str, list], columns: Sequence[str]) -> list[tuple[str, object]]:
    """Raw indicator names ``{col}_{value}`` and ``{col}_nan`` in column order."""
    out = []
    for c in columns:
        for v in vocabulary.get(c, []):
            out.append((f"{c}_{v}", (c, v)))
        out.append((f"{c}_nan", (c, None)))
    return out


def one_hot_joint(
    train: DataFrame,
    test: DataFrame,
    key: str = "sk_id_curr",
    target: str | None = "target",
) -> tuple[DataFrame, list[str]]:
    """One indicator column per category value plus a NULL indicator for
    every text column, fitted over train and test together; numbers and
    booleans stay numbers; everything becomes a 32-bit float.

    Returns one DataFrame holding ``key``, ``split``, ``label`` and the
    features (filter ``split`` for the train and test matrices; the test ids
    are its ``key``), and the feature names, cleaned and unique.
    """
    base = prepare_base(train, test, key, target) if target else union_splits(train, test)
    return one_hot_matrix(base, [key, "split"] + (["label"] if target else []))


def one_hot_matrix(base: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """As :func:`one_hot_joint`, of rows that are stacked already; ``keep`` columns come first
    and are not features."""
    strings = _string_columns(base, keep)
    vocab = fit_vocabulary(base, strings)
    raw, exprs = [], []
    for c in base.columns:
        if c in keep:
            continue
        if c in strings:
            for name, (col, v) in one_hot_names(vocab, [c]):
                cond = f"{quoted(col)} IS NULL" if v is None else f"{quoted(col)} = {sql_string(v)}"
                raw.append(name)
                exprs.append(F.expr(f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS FLOAT)"))
        else:
            raw.append(c)
            exprs.append(to_float32(c))
    names = unique_clean_names(raw)
    out = base.select(*keep, *[e.alias(n) for e, n in zip(exprs, names)])
    return out, names


def sanitized_value_names(df: DataFrame, skip: Sequence[str] = ()) -> list[tuple[str, str]]:
    """(raw, clean) names of the indicator columns one-hot encoding would
    make from ``df``'s text columns; raw names taken in code-point order."""
    strings = _string_columns(df, skip)
    vocab = fit_vocabulary(df, strings)
    raw = sorted(set(name for name, _ in one_hot_names(vocab, strings)))
    return list(zip(raw, unique_clean_names(raw)))

