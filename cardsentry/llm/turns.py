"""Numbering the turns of conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turn numbers that are counted together, so that no task needs all turns of a long conversation.
RUN_TURNS = 1000
NO_TURN = -(2**60)  # sorts before every run of turn numbers


def placed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (0, 1, 2, ...), turn, role and text in the order of turn, a missing turn first.

    Rows of one turn number are ordered by role and text, repeated rows are numbered like
    others, and a null role or text becomes empty.  Rows without a conv_id belong to no
    conversation.
    """
    run = F.coalesce(F.floor(F.col("turn") / RUN_TURNS), F.lit(NO_TURN))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], run.alias("run")
    )
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "run").count().select("conv_id", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    order = Window.partitionBy("conv_id", "run").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.withColumn("nth", F.row_number().over(order) - 1).join(runs, ["conv_id", "run"])
    return placed.select("conv_id", (F.col("first") + F.col("nth")).alias("place"), "turn", "role", "text")
