"""Attaching per-key feature blocks to entity rows.

Blocks come out of ``groupBy(key)`` and are already hash-partitioned on the
key, so a chain of left joins on that key shuffles the entity side once and
re-uses the blocks' partitioning; AQE may still turn a join into a broadcast
when it measures a block below its size threshold at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.expressions import age_band, age_years, float32_sql, named, quoted


def narrow_block(block: DataFrame, key: str) -> DataFrame:
    """Every non-key numeric column becomes a 32-bit float, with infinite and
    overflowing values NULL; the key and text columns are unchanged."""
    cols = []
    for field in block.schema.fields:
        if field.name != key and isinstance(field.dataType, T.NumericType):
            cols.append(named(float32_sql(quoted(field.name)), field.name))
        else:
            cols.append(F.col(field.name))
    return block.select(*cols)


def attach_features(
    entity: DataFrame, blocks: Iterable[DataFrame], key: str, narrow: bool = True
) -> DataFrame:
    """Left-join each block (one row per key) onto the entity rows.

    Entities without a block row get NULL in all of that block's columns,
    counts included. No entity is repeated or dropped, provided each block has
    at most one row per key, which every rollup guarantees.
    """
    out = entity
    for block in blocks:
        out = out.join(narrow_block(block, key) if narrow else block, on=key, how="left")
    return out


def attach_scores(
    applicants: DataFrame,
    scores: DataFrame,
    key: str = "sk_id_curr",
    gender_col: str = "code_gender",
    days_birth_col: str = "days_birth",
) -> DataFrame:
    """Scores ``(key, y, p)`` beside gender, age and age band, matched by key."""
    people = applicants.select(key, gender_col, days_birth_col)
    joined = scores.select(key, "y", "p").join(people, on=key, how="inner")
    age = age_years(days_birth_col)
    return joined.select(
        key,
        gender_col,
        F.col("y").cast("int").alias("y"),
        F.col("p").cast("double").alias("p"),
        age.alias("age"),
        age_band(age).alias("age_bin"),
    )
