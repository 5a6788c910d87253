"""Preference pairs of conversations as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def conversation_turns(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation with ``turns``, an array of (role, text) in turn order.

    Turns without a number come last, ordered by role and text. A numbered row that is
    repeated counts once; one without a number may be said again, so it counts every time. A
    NULL role becomes ``user`` and a NULL text is empty. Rows without a conversation id
    belong to no other row: each is a conversation of its own. A conversation is one
    training record, so its turns belong in one row.
    """
    turn = F.struct(
        F.col(turn_col).isNull().alias("unnumbered"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("user")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    rows = conversations.select(F.col(id_col), turn.alias("said"))
    times = F.when(F.col("said.unnumbered"), F.col("count").cast("int")).otherwise(1)
    counted = rows.where(F.col(id_col).isNotNull()).groupBy(id_col, "said").count()
    joined = counted.groupBy(id_col).agg(F.flatten(F.collect_list(F.array_repeat("said", times))).alias("said"))
    alone = rows.where(F.col(id_col).isNull()).select(id_col, F.array("said").alias("said"))
    plain = F.transform(F.array_sort("said"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return joined.union(alone).select(id_col, plain.alias("turns"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    """Text pieces with ``train``: only what the assistant says, and its end mark, is learned."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), (t["role"] == TRAINED_ROLE).alias("train")),
    )))


def preference_records(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """``pairs`` with the two conversations replaced by a prompt and two completions.

    Both columns hold arrays of (role, text). The turns they share from the start are
    rendered once as ``prompt``, and ``n_prompt_turns`` counts them. The others become
    ``chosen`` and ``rejected``, arrays of (text, train): concatenated after the prompt they
    give the full conversation, and only pieces with ``train`` count in the loss. Equal
    conversations give two empty completions; a NULL conversation counts as empty, a NULL
    text inside one as empty text, and a NULL role or turn as the user's.
    ``comparable`` is true if both completions have something to learn. Every row stays,
    repeated ones too, and no data moves between tasks.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    best, other = (
        F.transform(F.coalesce(pairs[f"`{c}`"], empty), lambda t: F.struct(
            F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ))
        for c in (chosen_col, rejected_col)
    )
    shorter = F.least(F.size("__best"), F.size("__other"))
    same = F.zip_with(
        F.slice("__best", F.lit(1), shorter), F.slice("__other", F.lit(1), shorter), lambda a, b: a == b
    )
    first_difference = F.array_position(same, False)
    common = F.when(first_difference > 0, first_difference - 1).otherwise(shorter).cast("int")
    rest = lambda turns: F.slice(turns, F.col("__common") + 1, F.size(turns))
    rendered = F.transform(
        F.slice("__best", F.lit(1), F.col("__common")), lambda t: F.concat(_header(t), _body(t))
    )
    learns = lambda turns: F.exists(rest(turns), lambda t: t["role"] == TRAINED_ROLE)
    added = [chosen_col, rejected_col, "n_prompt_turns", "prompt", "chosen", "rejected", "comparable"]
    kept = [pairs[f"`{c}`"] for c in pairs.columns if c not in added]
    return (
        pairs.select(*kept, best.alias("__best"), other.alias("__other"))
        .withColumn("__common", common)
        .select(
            *[f"`{c}`" for c in pairs.columns if c not in added],
            F.col("__common").alias("n_prompt_turns"),
            F.array_join(rendered, "").alias("prompt"),
            _segments(rest("__best")).alias("chosen"),
            _segments(rest("__other")).alias("rejected"),
            (learns("__best") & learns("__other")).alias("comparable"),
        )
    )
