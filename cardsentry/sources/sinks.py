"""Encoders and writers: alarm messages, transaction replay messages, dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.functions.time import epoch_seconds

_TIME_FIELDS = ("alarm_time", "previous_transaction_time", "current_transaction_time", "burst_start")
_HIDDEN_FIELDS = ("seq", "window_no")


def alarm_messages(alarms: DataFrame) -> DataFrame:
    """Each alarm as a JSON object with only its own (non-NULL) fields.

    Times are epoch seconds, locations {lat, lon}; seq and window_no stay out of the JSON.
    """
    fields = []
    for name in schemas.ALARM_COLUMNS:
        if name in _HIDDEN_FIELDS:
            continue
        col = epoch_seconds(F.col(name)) if name in _TIME_FIELDS else F.col(name)
        fields.append(col.alias(name))
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return alarms.select("seq", "alarm_type", body.alias("alarm_json"))


def transaction_messages(tx: DataFrame) -> DataFrame:
    """Each distinct transaction as a replay message keyed by user id; NULL fields written as null."""
    d = tx.dropDuplicates(["seq"])
    body = F.to_json(
        F.struct(
            "card_id", "user_id", "value", "latitude", "longitude",
            epoch_seconds(F.col("ts")).alias("timestamp"), "available_limit", "anomaly", "anomaly_type",
        ),
        {"ignoreNullFields": "false"},
    )
    return d.select("seq", F.col("user_id").cast("string").alias("msg_key"), body.alias("msg_value"))


def write_messages(messages: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write messages to a folder (Parquet files); ``order_by`` range-partitions them in order."""
    out = messages.orderBy(order_by) if order_by else messages
    out.write.mode("overwrite").parquet(path)


def alarm_records(alarms: DataFrame) -> DataFrame:
    """Alarms as broker records of the Alarms topic, without a key."""
    return alarm_messages(alarms).select(F.lit("Alarms").alias("topic"), F.lit(None).cast("string").alias("key"), F.col("alarm_json").alias("value"))


def transaction_records(tx: DataFrame) -> DataFrame:
    """Transactions as broker records of the Transactions topic, keyed by user id."""
    return transaction_messages(tx).select(F.lit("Transactions").alias("topic"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def write_kafka(records: DataFrame, brokers: str) -> None:
    """Publish records (topic, key, value) to their topics (needs the Kafka connector on the class path)."""
    records.write.format("kafka").option("kafka.bootstrap.servers", brokers).save()


def write_table(df: DataFrame, path: str, force: bool = False) -> None:
    """Store a table; an existing one is kept unchanged unless ``force`` replaces it."""
    df.write.mode("overwrite" if force else "ignore").parquet(path)
