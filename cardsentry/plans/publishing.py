"""Publishing landed transactions to the broker's transaction topic, exactly once and in order.

The topic is a folder of records, as a connector would load them.  Transactions go out in
batches of ascending seq.  A batch is written first and then entered in a ledger, with the last
seq it holds and how many records each partition got.  Records count only once their batch
is in the ledger, so a publisher that stopped anywhere carries on behind the last entry and
overwrites what it had not finished.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.functions.numbers import epoch_seconds_to_ts
from cardsentry.plans.workspace import new_run_dir, stored
from cardsentry.sources import feed, sinks, tables

PARTITIONS = 3
BATCH_ROWS = 100_000_000
# Records that are numbered together in one task.
RANGE_ROWS = 1_000_000
LEDGER = "source string, last_seq bigint, counts array<bigint>, batch int"
RECORDS = "source string, seq bigint, topic string, partition int, offset bigint, key string, value string, batch int"


def read_ledger(spark: SparkSession, topic_dir: str) -> list:
    """The entries so far, one per finished batch, oldest first."""
    spark.createDataFrame([], LEDGER).drop("batch").write.mode("ignore").parquet(f"{topic_dir}/ledger/batch=-1")
    return spark.read.schema(LEDGER).parquet(f"{topic_dir}/ledger").orderBy("batch").collect()


def enter(spark: SparkSession, topic_dir: str, batch: int, source: str, last_seq: int, counts: list[int]) -> None:
    """Enter a finished batch in the ledger; from then on its records are published."""
    entry = spark.createDataFrame([(source, last_seq, counts, batch)], LEDGER).drop("batch")
    entry.coalesce(1).write.mode("overwrite").parquet(f"{topic_dir}/ledger/batch={batch}")


def _numbered(records: DataFrame, first: list[int], rows: int) -> DataFrame:
    """The records with their offsets: per partition in order of seq, from ``first`` on.

    Ranges of seq are numbered side by side, each from the sum of those before it.
    """
    ranges = records.repartitionByRange(math.ceil(rows / RANGE_ROWS), "seq").withColumn("range", F.spark_partition_id())
    placed = stored(ranges, "records")
    earlier = Window.partitionBy("partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range", "partition").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    nth = F.row_number().over(Window.partitionBy("range", "partition").orderBy("seq")) - 1
    before = F.element_at(F.array(*map(F.lit, first)), F.col("partition") + 1)
    numbered = placed.withColumn("nth", nth).join(starts, ["range", "partition"])
    return numbered.withColumn("offset", (before + F.col("start") + F.col("nth")).cast("bigint"))


def publish(tx: DataFrame, source: str, topic_dir: str, partitions: int = PARTITIONS, batch_rows: int = BATCH_ROWS) -> int:
    """Send the transactions of a table that its ledger doesn't have yet; returns how many batches that took.

    All of a user's records go to one partition, in ascending seq; a repeated seq is sent
    once.  The number of partitions must stay the same for one topic.
    """
    spark = tx.sparkSession
    ledger = read_ledger(spark, topic_dir)
    if any(len(entry["counts"]) != partitions for entry in ledger):
        raise ValueError("the topic has another number of partitions")
    offsets = [sum(entry["counts"][p] for entry in ledger) for p in range(partitions)]
    sent = max((entry["last_seq"] for entry in ledger if entry["source"] == source), default=None)
    waiting = tx if sent is None else tx.where(F.col("seq") > sent)
    rows, last = waiting.agg(F.count("*"), F.max("seq")).first()
    if not rows:
        return 0
    shares = [i / math.ceil(rows / batch_rows) for i in range(1, math.ceil(rows / batch_rows))]
    cuts = waiting.agg(F.percentile_approx("seq", shares)).first()[0] if shares else []
    bounds = sorted({*cuts, last})
    for batch, bound in enumerate(bounds, len(ledger)):
        part = waiting.where(F.col("seq") <= bound) if sent is None else waiting.where(F.col("seq").between(sent + 1, bound))
        user = F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int")
        records = _numbered(sinks.transaction_messages(part).withColumn("partition", user), offsets, rows)
        path = f"{topic_dir}/records/batch={batch}"
        records.select(
            F.lit(source).alias("source"), "seq", F.lit(feed.TRANSACTIONS_TOPIC).alias("topic"), "partition", "offset",
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
        ).write.mode("overwrite").parquet(path)
        met = {r["partition"]: r["count"] for r in spark.read.parquet(path).groupBy("partition").count().collect()}
        counts = [met.get(p, 0) for p in range(partitions)]
        enter(spark, topic_dir, batch, source, bound, counts)
        offsets, sent = [a + b for a, b in zip(offsets, counts, strict=True)], bound
    return len(bounds)


def published(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The topic: all records of finished batches."""
    finished = len(read_ledger(spark, topic_dir))
    if not finished:
        return spark.createDataFrame([], RECORDS).drop("batch")
    return spark.read.schema(RECORDS).parquet(f"{topic_dir}/records").where(F.col("batch") < finished).drop("batch")


def transaction_publisher(spark: SparkSession, data_dir: str, partitions: int = PARTITIONS) -> DataFrame:
    """Publish the history and then what landed after it; returns the topic with card, time and amount read back."""
    topic_dir = new_run_dir(spark, "transactions-topic")
    recent = tables.read_recent_transactions(spark, data_dir)
    unlabelled = recent.withColumns({"anomaly": F.lit(None).cast("boolean"), "anomaly_type": F.lit(None).cast("string")})
    publish(tables.read_transactions(spark, data_dir), "txn_history", topic_dir, partitions)
    publish(unlabelled, "txn_recent", topic_dir, partitions)
    body = F.from_json("value", "card_id bigint, timestamp double, value double")
    sent = published(spark, topic_dir).withColumn("body", body)
    return sent.select(
        "source", "seq", "topic", "partition", "offset", "key", "value", "body.card_id", epoch_seconds_to_ts(F.col("body.timestamp")).alias("ts"),
        F.col("body.value").alias("amount"),
    )
