"""Detection on newly landed transactions only, carrying on from what earlier runs left behind.

A run reads its new transactions and one small state per card and user: the previous
arrivals, the unfinished block and window, the baseline and the histories.  It stores its
alarms and the states it changed, and then enters in a ledger how far it came.  So a run that
is repeated finds nothing new, and one that stopped is done again from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.config import RuleConfig
from cardsentry.plans.workspace import new_run_dir, stored
from cardsentry.sources import tables
from cardsentry.sources.profiles import load_cards
from cardsentry.streaming.jobs import ALARMS, amount_alarms, wide_alarms
from cardsentry.streaming.running import RunningTable, batches
from cardsentry.streaming.state import STATES, carry_on, keyed_rows, latest_states, with_profiles

LEDGER = "source string, last_seq bigint"


def detect_new(tx: DataFrame, source: str, card_export: DataFrame, out_dir: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Run the ten rules on a table's transactions that no earlier run has seen; returns the alarms that this adds.

    ``source`` names the table; all its transactions follow those of tables seen before.  An
    added alarm may belong to an older transaction whose window is only now complete, so each
    one says from which table its transaction is.
    """
    spark = tx.sparkSession
    ledger = batches(spark, f"{out_dir}/ledger", LEDGER).orderBy("batch").collect()
    sources = list(dict.fromkeys([*(r["source"] for r in ledger), source]))
    seen = max((r["last_seq"] for r in ledger if r["source"] == source), default=None)
    new = tx if seen is None else tx.where(F.col("seq") > seen)
    last, run = new.agg(F.max("seq")).first()[0], len(ledger)
    if last is None:
        return spark.createDataFrame([], f"source string, {ALARMS}")
    # The number of the source travels in place of the arrival.
    numbered = tables.distinct_transactions(new).withColumn("broker_time", F.timestamp_micros(F.lit(sources.index(source))))
    states = RunningTable(f"{out_dir}/states", STATES, latest_states)
    rows = keyed_rows(with_profiles(numbered, load_cards(card_export)))
    folded = stored(carry_on(rows, states.read(spark), cfg), "folded")
    alarms = wide_alarms(folded.where("blob IS NULL")).unionByName(amount_alarms(numbered, cfg))
    name = F.element_at(F.array(*map(F.lit, sources)), (F.unix_micros("arrival") + 1).cast("int"))
    path = f"{out_dir}/alarms/batch={run}"
    alarms.select(name.alias("source"), *schemas.ALARM_COLUMNS).write.mode("overwrite").parquet(path)
    states.add(folded.where("blob IS NOT NULL").select("kind", "key", F.lit(run).alias("run"), "blob"), run)
    spark.createDataFrame([(source, last)], LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/ledger/batch={run}")
    return spark.read.parquet(path)


def incremental_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarms that the transactions landed after the history add to those of the history."""
    cards, out_dir = tables.read_card_export(spark, data_dir), new_run_dir(spark, "incremental-detection")
    detect_new(tables.read_transactions(spark, data_dir), "txn_history", cards, out_dir)
    return detect_new(tables.read_recent_transactions(spark, data_dir), "txn_recent", cards, out_dir)
