"""Chat formatting: keep the longest log of each conversation and render it.

A chat service that logs the whole exchange after every turn stores the same opening many
times.  Every conversation gets a running hash over its turns; one whose final hash equals
a running hash of a longer conversation is a snapshot of it and goes, and equal
conversations count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns hashed, and later rendered, together; longer conversations are split into such runs.
RUN_TURNS = 1000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """Per conversation and turn number: two 64-bit hashes of what was said, and the rows it took."""
    said = [F.col("turn"), F.col("role"), F.col("text"), F.col("role").isNull(), F.col("text").isNull()]
    rows = turns.select("conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"))
    return rows.distinct().groupBy("conv_id", "turn").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n")
    )


def _run() -> Column:
    return F.floor(F.col("turn") / RUN_TURNS)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Running hashes (a, b) and row count n of each conversation up to each turn; is_last marks its end.

    Each turn's hash covers its number, so combining them by XOR keeps the order.  Runs of
    turns are accumulated apart and then shifted by what lies before them.
    """
    hashes = _turn_hashes(turns).withColumn("run", _run())
    conversation = Window.partitionBy("conv_id")
    before = conversation.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = hashes.groupBy("conv_id", "run").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n"), F.max("turn").alias("end")
    )
    runs = runs.select(
        "conv_id",
        "run",
        *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"],
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        F.max("end").over(conversation).alias("end"),
    )
    so_far = Window.partitionBy("conv_id", "run").orderBy("turn")
    return hashes.join(runs, ["conv_id", "run"]).select(
        "conv_id",
        "turn",
        *[F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"],
        (F.sum("n").over(so_far) + F.col("n0")).alias("n"),
        (F.col("turn") == F.col("end")).alias("is_last"),
    )


def _clean(turns: DataFrame) -> DataFrame:
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.col("turn"), F.lit(-1)).cast("long").alias("turn"), "role", "text"
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that are no opening of a longer one.

    Of equal conversations the smallest conv_id stays.  Rows without a conv_id belong to
    no conversation, a missing turn number sorts first, repeated rows count once, and a
    missing role or text differs from an empty one.
    """
    prefixes = turn_prefixes(_clean(turns))
    whole = prefixes.where("is_last").groupBy("a", "b", "n").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    openings = prefixes.where("NOT is_last").select("a", "b", "n").distinct()
    return whole.join(openings, ["a", "b", "n"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """The kept conversations as chat-template text, in parts of at most 1000 turn numbers.

    Returns conv_id, part (from 0 in the order of turns), n_turns of the part, n_copies and
    text.  A missing role is rendered as ``unknown`` and a missing text as an empty turn.
    """
    line = F.concat(
        F.lit(OPEN), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(CLOSE + "\n")
    )
    said = _clean(turns).join(kept.select("conv_id", "n_copies"), "conv_id")
    parts = said.groupBy("conv_id", _run().alias("run")).agg(
        F.first("n_copies").alias("n_copies"),
        F.array_sort(F.collect_set(F.struct("turn", "role", "text", line.alias("line")))).alias("said"),
    )
    return parts.select(
        "conv_id",
        (F.row_number().over(Window.partitionBy("conv_id").orderBy("run")) - 1).alias("part"),
        F.size("said").alias("n_turns"),
        "n_copies",
        F.array_join("said.line", "").alias("text"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Collapse snapshots and copies, then render what is left; see the functions above."""
    return render(turns, maximal_conversations(turns))
