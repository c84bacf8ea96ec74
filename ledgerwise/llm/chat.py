"""Chat logs rendered for training, with cumulative snapshots collapsed first.

Chat services often log a conversation again after every turn, so shorter logs are
prefixes of longer ones. Each turn gets a rolling hash of everything up to it. A
conversation whose full hash occurs as such a prefix elsewhere is a snapshot and goes;
of identical conversations the smallest id stays. Only hashes are compared, and only
built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import attach_by_key, stored

PART_TURNS = 1024
"""Turns rendered into one row: bounds what a single task gathers of an endless conversation."""

LAST = (1 << 63) - 1


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(LAST)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def rolling_prefixes(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, the hash (h1, h2) of all turns up to it, and whether it is the last.

    A hash is the exclusive or of one 128-bit hash per distinct turn row, turn number
    included. Totals are first taken per part of ``PART_TURNS`` turns and carried over,
    so a conversation that holds much of the data is still worked on in many tasks.
    """
    rows = (
        _turns(conversations)
        .select(
            "conv_id",
            "turn",
            F.xxhash64("turn", "role", "text").alias("h1"),
            F.xxhash64(F.lit("second"), "text", "turn", "role").alias("h2"),
        )
        .distinct()
        .groupBy("conv_id", _part().alias("part"), "turn")
        .agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    )
    parts = rows.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    whole = Window.partitionBy("conv_id").orderBy("part")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.bit_xor("p1").over(before), F.lit(0)).alias("p1"),
        F.coalesce(F.bit_xor("p2").over(before), F.lit(0)).alias("p2"),
        F.lead("part").over(whole).isNull().alias("final"),
    )
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(carried, ["conv_id", "part"]).select(
        "conv_id",
        "turn",
        F.bit_xor("h1").over(so_far).bitwiseXOR(F.col("p1")).alias("h1"),
        F.bit_xor("h2").over(so_far).bitwiseXOR(F.col("p2")).alias("h2"),
        (F.col("final") & F.lead("turn").over(inside).isNull()).alias("last"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id of every conversation that no longer or equal one makes redundant."""
    prefixes = stored(rolling_prefixes(conversations), "turn-prefixes")
    complete = prefixes.where("last").groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("not last").select("h1", "h2").distinct()
    return complete.join(continued, ["h1", "h2"], "left_anti").select("conv_id")


def _part() -> Column:
    return F.floor(F.col("turn") / PART_TURNS).cast("bigint")


def render_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup. Markers inside a text are broken up, so no text can forge a turn."""
    plain = F.replace(text, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|start|>"), F.replace(role, F.lit("<|"), F.lit("< |")), F.lit("\n"), plain, F.lit("<|end|>\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as training text: conv_id, part, n_turns, text.

    ``conversations`` has conv_id, turn, role and text. Turns are ordered by number;
    those without one come last. Rows that share a turn number are ordered by role and
    text, exact repeats count once. A null role is ``unknown``, a null text empty; rows
    with a null conv_id are left out. A conversation of up to ``PART_TURNS`` rows fills one
    row (part 0), a longer one has a row per ``PART_TURNS`` turn numbers; joining its parts in order gives the
    whole. Other columns are not read, and an empty table gives an empty result.
    """
    turns = _turns(conversations)
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size"))
    kept = stored(sizes.join(maximal_conversations(conversations), "conv_id"), "maximal-conversations")
    total = kept.agg(F.sum("size")).first()[0] or 0
    line = F.struct("turn", "role", "text")
    return (
        attach_by_key(turns, kept, "conv_id", "size", total)
        .groupBy("conv_id", F.when(F.col("size") <= PART_TURNS, 0).otherwise(_part()).alias("number"))
        .agg(F.array_sort(F.collect_set(line)).alias("lines"))
        .select(
            "conv_id",
            F.col("number").alias("part"),
            F.size("lines").cast("bigint").alias("n_turns"),
            F.array_join(F.transform("lines", lambda x: render_turn(x["role"], x["text"])), "").alias("text"),
        )
    )
