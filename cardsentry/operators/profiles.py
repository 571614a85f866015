"""Card and user profile roll-ups from the transaction history.

All are hash aggregates with partial (map-side) phases, so a busy card shrinks to a
few partial rows per input split before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.schemas import CARD_COLUMNS
from cardsentry.sources.tables import distinct_transactions

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _epoch_ts():
    return F.timestamp_micros(F.lit(0))


def last_arrivals(tx: DataFrame) -> DataFrame:
    """Per card: number of distinct transactions and the fields of the last arrival (greatest seq)."""
    d = distinct_transactions(tx.select("seq", "card_id", "ts", "latitude", "longitude", "available_limit"))
    last = F.max_by(F.struct("latitude", "longitude", "ts", "available_limit"), F.col("seq"))
    return d.groupBy("card_id").agg(F.count(F.lit(1)).alias("tx_count"), last.alias("last"), F.max("ts").alias("max_ts"))


def card_snapshot(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """The card table rolled forward: position, time and limit of each card's last arrival.

    Cards without transactions keep their values; transactions of unknown cards are ignored.
    """
    agg = last_arrivals(tx)
    j = cards.join(agg, "card_id", "left")
    has = F.col("tx_count").isNotNull()
    return j.select(
        "card_id",
        "user_id",
        "avg_value",
        "std_dev",
        "credit_limit",
        F.when(has, F.col("last.available_limit")).otherwise(F.col("available_limit")).alias("available_limit"),
        F.when(has, F.col("last.latitude")).otherwise(F.col("last_lat")).alias("last_lat"),
        F.when(has, F.col("last.longitude")).otherwise(F.col("last_lon")).alias("last_lon"),
        F.when(has, F.col("last.ts")).otherwise(F.col("last_transaction_time")).alias("last_transaction_time"),
        F.when(has, F.coalesce(F.col("transaction_count"), F.lit(0)) + F.col("tx_count"))
        .otherwise(F.col("transaction_count"))
        .alias("transaction_count"),
    )


def user_last_transaction(snapshot: DataFrame) -> DataFrame:
    """Each card-owning user's latest activity by event time; ties go to the lowest card id."""
    t = F.coalesce(F.col("last_transaction_time"), _epoch_ts())
    pick = F.max_by(
        F.struct(
            F.col("card_id"),
            t.alias("last_transaction_time"),
            F.coalesce(F.col("last_lat"), F.lit(0.0)).alias("last_lat"),
            F.coalesce(F.col("last_lon"), F.lit(0.0)).alias("last_lon"),
        ),
        F.struct(t, -F.col("card_id")),
    )
    return (
        snapshot.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(pick.alias("p"))
        .select("user_id", "p.card_id", "p.last_transaction_time", "p.last_lat", "p.last_lon")
    )


def user_activity(user_export: DataFrame, last: DataFrame) -> DataFrame:
    """Every exported user with the latest activity; users without cards get epoch 0 at (0, 0)."""
    j = user_export.select("user_id").join(last, "user_id", "left")
    return j.select(
        "user_id",
        "card_id",
        F.coalesce(F.col("last_transaction_time"), _epoch_ts()).alias("last_transaction_time"),
        F.coalesce(F.col("last_lat"), F.lit(0.0)).alias("last_lat"),
        F.coalesce(F.col("last_lon"), F.lit(0.0)).alias("last_lon"),
    )


def card_status(cards: DataFrame, as_of: dt.datetime | None = None, days: float = 30.0) -> DataFrame:
    """Days idle as of ``as_of`` (a missing time counts as epoch 0), dormant (>= days), overdrawn (< 0)."""
    as_of = as_of or dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    as_of_us = int((as_of - EPOCH).total_seconds() * 1_000_000) if as_of.tzinfo else int(
        (as_of.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() * 1_000_000
    )
    last_us = F.coalesce(F.unix_micros("last_transaction_time"), F.lit(0))
    idle = (F.lit(as_of_us) - last_us).cast("double") / F.lit(86_400_000_000.0)
    return cards.select(
        "card_id",
        idle.alias("days_idle"),
        (idle >= F.lit(days)).alias("dormant"),
        F.coalesce(F.col("available_limit") < 0, F.lit(False)).alias("overdrawn"),
    )


def latest_baselines(features: DataFrame) -> DataFrame:
    """Per card, the mean of its highest full window whose mean is not NULL."""
    return (
        features.filter(F.col("wend") & F.col("window_mean").isNotNull())
        .groupBy("card_id")
        .agg(F.max_by("window_mean", "window_no").alias("latest_mean"))
    )


def upsert_card_profiles(cards: DataFrame, tx: DataFrame, features: DataFrame) -> DataFrame:
    """A new profile snapshot: latest spending baseline, latest activity, grown count.

    ``features`` is ``card_features`` of the same transactions (for the baselines).
    """
    agg = last_arrivals(tx).select("card_id", "tx_count", "max_ts")
    return with_activity(cards, agg.join(latest_baselines(features), "card_id", "left"))


def with_activity(cards: DataFrame, activity: DataFrame) -> DataFrame:
    """Profiles brought up to date by card summaries: tx_count, max_ts and latest_mean."""
    j = cards.join(activity, "card_id", "left")
    has = F.col("tx_count").isNotNull()
    return j.select(
        "card_id",
        "user_id",
        F.coalesce(F.col("latest_mean"), F.col("avg_value")).alias("avg_value"),
        "std_dev",
        "credit_limit",
        "available_limit",
        "last_lat",
        "last_lon",
        F.greatest(F.col("last_transaction_time"), F.col("max_ts")).alias("last_transaction_time"),
        F.when(has, F.coalesce(F.col("transaction_count"), F.lit(0)) + F.col("tx_count"))
        .otherwise(F.col("transaction_count"))
        .alias("transaction_count"),
    ).select(*CARD_COLUMNS)


def user_card_lists(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Each user's owned cards (profiles naming the user), ascending and distinct; [] when none."""
    owned = (
        cards.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("card_id")).alias("owned"))
    )
    j = users.join(owned, "user_id", "left")
    lst = F.coalesce(F.col("owned"), F.array().cast("array<bigint>"))
    return j.select(
        "user_id", lst.alias("cards"), F.size(lst).cast("int").alias("card_count"), "last_lat", "last_lon"
    )


__all__ = [
    "card_snapshot",
    "user_last_transaction",
    "user_activity",
    "card_status",
    "upsert_card_profiles",
    "user_card_lists",
    "RuleConfig",
]
