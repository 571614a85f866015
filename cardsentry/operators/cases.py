"""Alarms of a card that lie close together in time, gathered into cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _run_start(start: str, end: str, gap: float, within: WindowSpec) -> Column:
    """Start of the run a row belongs to: rows at most ``gap`` seconds after the one before stay together."""
    apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(within)) > int(gap * 1_000_000)
    return F.when(F.coalesce(apart, F.lit(True)), F.col(start))


def alarm_cases(alarms: DataFrame, tx: DataFrame, gap: float = 3600.0) -> DataFrame:
    """One row per case: its card, time range, alarms, alarm types, transactions and their amount.

    ``alarms`` is read more than once and should be a stored table; ``tx`` are distinct
    transactions.  Runs are found per card and day first, and only those few runs are joined
    across days, so a busy card's alarms never meet in one task.
    """
    keyed = alarms.select("card_id", "alarm_time", "alarm_type", "seq", F.floor(F.unix_seconds("alarm_time") / 86_400).alias("day"))
    in_day = Window.partitionBy("card_id", "day").orderBy("alarm_time")
    begun = keyed.withColumn("run", _run_start("alarm_time", "alarm_time", gap, in_day))
    runs = begun.withColumn("run", F.last("run", ignorenulls=True).over(in_day))

    by_run = Window.partitionBy("card_id").orderBy("run")
    spans = runs.groupBy("card_id", "run").agg(F.max("alarm_time").alias("run_end"))
    joined = spans.withColumn("case_start", _run_start("run", "run_end", gap, by_run))
    joined = joined.select("card_id", "run", F.last("case_start", ignorenulls=True).over(by_run).alias("case_start"))

    per_transaction = runs.join(joined, ["card_id", "run"]).groupBy("card_id", "case_start", "seq").agg(
        F.max("alarm_time").alias("case_end"), F.count(F.lit(1)).alias("alarms"), F.collect_set("alarm_type").alias("types")
    )
    return per_transaction.join(tx.select("seq", "value"), "seq", "left").groupBy("card_id", "case_start").agg(
        F.max("case_end").alias("case_end"),
        F.sum("alarms").alias("alarms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("alarm_types"),
        F.count("seq").alias("transactions"),
        F.sum("value").alias("amount"),
    )
