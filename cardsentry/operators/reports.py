"""Operational summaries of the detected alarms and of how they agree with feed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.time import local_time
from cardsentry.sources.tables import distinct_transactions


def card_alarm_summary(alarms: DataFrame) -> DataFrame:
    """Per card and alarm type: alarms, distinct transactions, first and last alarm time."""
    return alarms.groupBy("card_id", "alarm_type").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_distinct("seq").alias("transactions"),
        F.min("alarm_time").alias("first_alarm_time"),
        F.max("alarm_time").alias("last_alarm_time"),
    )


def alarms_with_transaction(alarms: DataFrame, tx: DataFrame, cols=("user_id",)) -> DataFrame:
    """Each alarm joined to fields of its triggering transaction (the row with its seq)."""
    d = distinct_transactions(tx.select("seq", *cols)).select("seq", *[F.col(c).alias(f"tx_{c}") for c in cols])
    return alarms.join(d, "seq", "left")


def user_alarm_summary(alarms: DataFrame, tx: DataFrame) -> DataFrame:
    """Per user of the triggering transaction: alarms, cards alarmed, types, most frequent type."""
    a = alarms_with_transaction(alarms.select("seq", "card_id", "alarm_type", "alarm_time"), tx).filter(
        F.col("tx_user_id").isNotNull()
    ).withColumnRenamed("tx_user_id", "user_id")
    per_type = a.groupBy("user_id", "alarm_type").agg(F.count(F.lit(1)).alias("k"))
    top = per_type.groupBy("user_id").agg(
        F.min_by("alarm_type", F.struct((-F.col("k")).alias("nk"), F.col("alarm_type"))).alias("top_type")
    )
    totals = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_distinct("card_id").alias("cards_alarmed"),
        F.count_distinct("alarm_type").alias("types"),
        F.max("alarm_time").alias("last_alarm_time"),
    )
    return totals.join(top, "user_id").select("user_id", "alarms", "cards_alarmed", "types", "top_type", "last_alarm_time")


def daily_alarm_counts(alarms: DataFrame, tz: str = "UTC") -> DataFrame:
    """Alarms and distinct cards per local calendar day and alarm type."""
    return alarms.groupBy(F.to_date(local_time("alarm_time", tz)).alias("day"), "alarm_type").agg(
        F.count(F.lit(1)).alias("alarms"), F.count_distinct("card_id").alias("cards")
    )


def alarm_label_agreement(alarms: DataFrame, tx: DataFrame) -> DataFrame:
    """Per alarm type: how many alarms fall on transactions the feed labels anomalous."""
    a = alarms_with_transaction(alarms.select("seq", "alarm_type"), tx, ("anomaly",))
    lab = F.col("tx_anomaly")
    agg = a.groupBy("alarm_type").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.sum(F.when(lab, 1).otherwise(0)).cast("bigint").alias("on_labelled"),
        F.sum(F.when(~lab, 1).otherwise(0)).cast("bigint").alias("on_unlabelled"),
        F.sum(F.when(lab.isNull(), 1).otherwise(0)).cast("bigint").alias("on_unknown"),
    )
    denom = F.col("on_labelled") + F.col("on_unlabelled")
    return agg.withColumn("precision", F.when(denom > 0, F.col("on_labelled") / denom))


def missed_labelled_anomalies(alarms: DataFrame, tx: DataFrame) -> DataFrame:
    """Per label type: labelled anomalies, those that raised no alarm, and recall."""
    labelled = distinct_transactions(tx.filter(F.col("anomaly")).select("seq", "anomaly_type"))
    alarmed = alarms.select("seq").distinct().withColumn("alarmed", F.lit(True))
    j = labelled.join(alarmed, "seq", "left")
    agg = j.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum(F.when(F.col("alarmed").isNull(), 1).otherwise(0)).cast("bigint").alias("missed"),
    )
    return agg.withColumn("recall", (F.col("labelled") - F.col("missed")) / F.col("labelled"))
