"""Runnable jobs: each takes (spark, data_dir) and returns its result as a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``: txn_history, txn_feed,
card_export and user_export.  Jobs that must store results (detection, seeding,
replay) write them under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.config import RuleConfig, ScaleConfig
from cardsentry.operators import approx, cases, matching, monitor, profiles, reports, rules, sharing, validation, velocity
from cardsentry.operators.hotkeys import sequence_features
from cardsentry.operators.multicard import multi_card_distance as _multi_card_distance
from cardsentry.plans.detection import detect_alarms
from cardsentry.plans.workspace import new_run_dir, stored, work_root
from cardsentry.sources import feed, sinks, tables
from cardsentry.sources.profiles import load_cards as _load_cards
from cardsentry.sources.profiles import load_users as _load_users

CFG = RuleConfig()


def _tx(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_transactions(spark, d)


def _cards(spark: SparkSession, d: str) -> DataFrame:
    return _load_cards(tables.read_card_export(spark, d))


def _users(spark: SparkSession, d: str) -> DataFrame:
    return _load_users(tables.read_user_export(spark, d))


def _features(spark: SparkSession, d: str, with_cards: bool = True) -> DataFrame:
    cards = _cards(spark, d) if with_cards else None
    return sequence_features(_tx(spark, d), cards, CFG, ScaleConfig.from_session(spark))


# ---------------------------------------------------------------- sources
def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _users(spark, data_dir)


def route_feed(spark: SparkSession, data_dir: str, with_alarms: bool = True) -> DataFrame:
    """Both topics from the earliest offset, each written to its own folder, then returned."""
    routed = feed.route_feed(tables.read_feed(spark, data_dir), with_alarms)
    out = new_run_dir(spark, "route-feed")
    routed.write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select(*feed.MESSAGE_COLUMNS)


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_transactions(tables.read_feed(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.rejected_messages(tables.read_feed(spark, data_dir))


def parse_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_alarms(tables.read_feed(spark, data_dir))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, users, transaction messages and alarm messages (redeliveries once)."""
    f = tables.read_feed(spark, data_dir)
    msgs = (
        f.filter(F.col("topic").isin(feed.TRANSACTIONS_TOPIC, feed.ALARMS_TOPIC))
        .select("topic", "msg_partition", "msg_offset")
        .distinct()
        .groupBy("topic")
        .count()
    )
    named = msgs.select(
        F.when(F.col("topic") == feed.TRANSACTIONS_TOPIC, "transaction_messages").otherwise("alarm_messages").alias("entity"),
        F.col("count").alias("n"),
    )
    entities = spark.createDataFrame(
        [("cards",), ("users",), ("transaction_messages",), ("alarm_messages",)], "entity string"
    )
    counts = (
        tables.read_card_export(spark, data_dir).select(F.lit("cards").alias("entity"), F.lit(1).alias("one"))
        .unionByName(tables.read_user_export(spark, data_dir).select(F.lit("users").alias("entity"), F.lit(1).alias("one")))
        .groupBy("entity").agg(F.count("one").alias("n"))
        .unionByName(named)
    )
    return entities.join(counts, "entity", "left").select("entity", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: messages, redeliveries, offset gaps, time range, parsed and rejected."""
    f = tables.read_feed(spark, data_dir)
    base = f.groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("msg_offset").alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    tx = feed.decode_transaction_messages(feed.topic_messages(f, feed.TRANSACTIONS_TOPIC))
    tx_side = tx.groupBy("msg_partition").agg(
        F.sum(feed.good_items(F.col("first_bad"), F.col("items"))).alias("good"),
        F.count_if(F.col("items").isNull() | (F.col("first_bad") > 0)).alias("bad"),
    ).withColumn("topic", F.lit(feed.TRANSACTIONS_TOPIC))
    al = feed.decode_alarm_messages(feed.topic_messages(f, feed.ALARMS_TOPIC))
    al_side = al.groupBy("msg_partition").agg(
        F.sum(F.when(F.col("valid"), 1).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("valid"), 0).otherwise(1)).alias("bad"),
    ).withColumn("topic", F.lit(feed.ALARMS_TOPIC))
    side = tx_side.unionByName(al_side)
    j = base.join(side, ["topic", "msg_partition"], "left")
    return j.select(
        "topic", "msg_partition", "messages", (F.col("rows") - F.col("messages")).alias("redelivered"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_broker_time", "last_broker_time",
        F.coalesce("good", F.lit(0)).cast("bigint").alias("good_rows"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("rejected"),
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages of the history, written in ascending seq to a folder, then returned."""
    msgs = sinks.transaction_messages(_tx(spark, data_dir))
    out = new_run_dir(spark, "replay")
    sinks.write_messages(msgs, out, order_by="seq")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- amount rules
def negative_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.negative_transactions(_tx(spark, data_dir), CFG)


def very_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.very_high_value(_tx(spark, data_dir), CFG)


def limit_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.limit_exceeded(_tx(spark, data_dir), CFG)


# ---------------------------------------------------------------- sequence rules
def rapid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rapid_transactions(None, CFG, _features(spark, data_dir, False))


def pin_avoidance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.pin_avoidance(None, CFG, _features(spark, data_dir, False))


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.travel_legs(None, CFG, _features(spark, data_dir, False))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.impossible_travel(None, CFG, _features(spark, data_dir, False))


def many_transactions_no_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.many_transactions_no_pin(None, CFG, _features(spark, data_dir, False))


def spending_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.spending_baselines(None, None, CFG, _features(spark, data_dir))


def ten_times_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.ten_times_average(None, None, CFG, _features(spark, data_dir))


def dormant_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.dormant_card_activity(None, None, CFG, _features(spark, data_dir))


def multi_card_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _multi_card_distance(_tx(spark, data_dir), CFG)


def out_of_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.out_of_order_rows(None, CFG, _features(spark, data_dir, False))


def running_available_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.running_available_limit(None, None, CFG, _features(spark, data_dir))


def limit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.limit_reconciliation(running_available_limit(spark, data_dir))


def enrich_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction with its card's baseline average and last activity time."""
    prof = _cards(spark, data_dir).select("card_id", "avg_value", "last_transaction_time")
    d = tables.distinct_transactions(_tx(spark, data_dir))
    return d.join(prof, "card_id", "left").select(*schemas.TXN_COLUMNS, "avg_value", "last_transaction_time")


# ---------------------------------------------------------------- detection
def detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten rules over the history with the card profiles (not stored)."""
    return detect_alarms(_tx(spark, data_dir), _cards(spark, data_dir), CFG, ScaleConfig.from_session(spark))


def all_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch detection job: writes the alarms table and the alarm messages, returns the table."""
    out = new_run_dir(spark, "alarms")
    alarms = detect(spark, data_dir)
    alarms.write.parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    sinks.write_messages(sinks.alarm_messages(written), f"{out}/messages")
    return written


def write_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm messages of the detection job, each holding only its own type's fields."""
    out = new_run_dir(spark, "alarm-messages")
    sinks.write_messages(sinks.alarm_messages(detect(spark, data_dir)), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- profiles
def card_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.card_snapshot(_cards(spark, data_dir), _tx(spark, data_dir))


def user_last_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_last_transaction(card_snapshot(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_activity(tables.read_user_export(spark, data_dir), user_last_transaction(spark, data_dir))


def card_status(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, days: float = 30.0) -> DataFrame:
    return profiles.card_status(_cards(spark, data_dir), as_of, days)


def upsert_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new card profile snapshot written next to (never over) the input; returned as written."""
    snap = profiles.upsert_card_profiles(_cards(spark, data_dir), _tx(spark, data_dir), _features(spark, data_dir))
    out = new_run_dir(spark, "card-profiles")
    snap.write.parquet(out)
    return spark.read.parquet(out)


def seed_profile_tables(spark: SparkSession, data_dir: str, force: bool = False, target: str | None = None) -> DataFrame:
    """Type both exports and store the card and user tables; existing tables stay unless forced."""
    target = target or f"{work_root(spark)}/profile-tables-{crc32(data_dir.encode()):08x}"
    cards = _cards(spark, data_dir)
    users = profiles.user_card_lists(_users(spark, data_dir).select("user_id", "last_lat", "last_lon"), cards)
    sinks.write_table(cards, f"{target}/cards", force)
    sinks.write_table(users, f"{target}/users", force)
    return spark.read.parquet(f"{target}/users")


# ---------------------------------------------------------------- validation
def card_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.card_owner_mismatch(_tx(spark, data_dir), _cards(spark, data_dir))


def user_card_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.user_card_list_drift(tables.read_user_export(spark, data_dir), _cards(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.orphan_transactions(_tx(spark, data_dir), tables.read_card_export(spark, data_dir))


# ---------------------------------------------------------------- monitoring
def scope_to_card(spark: SparkSession, data_dir: str, card_id: int = 7) -> DataFrame:
    return monitor.scope_to_card(_tx(spark, data_dir), tables.read_card_export(spark, data_dir), card_id)


def scope_to_user(spark: SparkSession, data_dir: str, user_id: int = 3) -> DataFrame:
    return monitor.scope_to_user(_tx(spark, data_dir), _users(spark, data_dir), user_id)


def labelled_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.labelled_timeline(_tx(spark, data_dir))


def limit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.limit_timeline(_tx(spark, data_dir))


def hourly_frequency(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return monitor.hourly_frequency(_tx(spark, data_dir), tz)


def time_extent(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return monitor.time_extent(_tx(spark, data_dir), tz)


def location_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.location_centroid(_tx(spark, data_dir))


def location_density(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    return monitor.location_density(_tx(spark, data_dir), cell_deg)


def recent_per_card(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    return monitor.recent_per_card(_tx(spark, data_dir), n)


def _feed_sides(spark: SparkSession, data_dir: str):
    f = tables.read_feed(spark, data_dir)
    return feed.parse_transactions(f), feed.parse_alarms(f)


def match_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a = _feed_sides(spark, data_dir)
    return matching.match_alarms(t, a)


def unmatched_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a = _feed_sides(spark, data_dir)
    return matching.unmatched_alarms(t, a)


def alarm_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a = _feed_sides(spark, data_dir)
    return matching.alarm_timeline(t, a)


def monitor_card(spark: SparkSession, data_dir: str, card_id: int = 7, use_alarms: bool = True, n: int = 10000):
    from cardsentry.plans.monitoring import monitor_card as run

    return run(spark, data_dir, card_id, use_alarms, n)


def monitor_user(spark: SparkSession, data_dir: str, user_id: int = 3, use_alarms: bool = True, n: int = 10000):
    from cardsentry.plans.monitoring import monitor_user as run

    return run(spark, data_dir, user_id, use_alarms, n)


# ---------------------------------------------------------------- approximate
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(_tx(spark, data_dir))


def approx_cards_per_cell(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    return approx.approx_cards_per_cell(_tx(spark, data_dir), cell_deg)


def approx_active_cards_per_day(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return approx.approx_active_cards_per_day(_tx(spark, data_dir), tz)


# ---------------------------------------------------------------- reports on detected alarms
def card_alarm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.card_alarm_summary(detect(spark, data_dir))


def user_alarm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_alarm_summary(detect(spark, data_dir), _tx(spark, data_dir))


def daily_alarm_counts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return reports.daily_alarm_counts(detect(spark, data_dir), tz)


def alarm_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alarm_label_agreement(detect(spark, data_dir), _tx(spark, data_dir))


def missed_labelled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missed_labelled_anomalies(detect(spark, data_dir), _tx(spark, data_dir))


def alarm_cases(spark: SparkSession, data_dir: str, gap: float = 3600.0) -> DataFrame:
    """Each card's alarms, gathered into cases of alarms at most ``gap`` seconds apart."""
    amounts = tables.distinct_transactions(_tx(spark, data_dir).select("seq", "value"))
    return cases.alarm_cases(stored(detect(spark, data_dir), "alarms"), amounts, gap)


# ---------------------------------------------------------------- use of cards
def _all_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions of the history and of what landed after it."""
    tx = [_tx(spark, data_dir), tables.read_recent_transactions(spark, data_dir)]
    old, new = (tables.distinct_transactions(t.select("seq", "ts", "card_id", "user_id")) for t in tx)
    return old.unionByName(new)


def user_card_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.user_card_sharing(_all_uses(spark, data_dir))


def card_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.card_sharing_rings(_all_uses(spark, data_dir))


def card_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.card_velocity_profile(tables.distinct_transactions(_tx(spark, data_dir).select("seq", "card_id", "ts", "value")))


# ---------------------------------------------------------------- learned detectors
def anomaly_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the hold-out transactions (seq divisible by 5) from a model of the feed's labels."""
    from cardsentry.operators.classifier import anomaly_label_classifier as run

    return run(_features(spark, data_dir))


def anomaly_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted anomaly scenario of labelled anomalous hold-out transactions."""
    from cardsentry.operators.classifier import anomaly_type_classifier as run

    return run(_features(spark, data_dir))
