"""Data-quality checks between transactions and the profile exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.sources.profiles import decode_card_list
from cardsentry.sources.tables import distinct_transactions


def card_owner_mismatch(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards whose transactions name a user other than the profile's owner (or the owner is NULL)."""
    d = distinct_transactions(tx.select("seq", "card_id", "user_id"))
    owners = cards.select("card_id", F.col("user_id").alias("owner_user_id"))
    j = d.join(owners, "card_id", "inner")
    mismatch = F.col("owner_user_id").isNull() | (F.col("user_id") != F.col("owner_user_id"))
    agg = j.groupBy("card_id", "owner_user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(mismatch, 1).otherwise(0)).cast("bigint").alias("mismatched"),
        F.count_distinct(F.when(mismatch, F.col("user_id"))).alias("other_users"),
    )
    return agg.filter(F.col("mismatched") > 0).select("card_id", "owner_user_id", "transactions", "mismatched", "other_users")


def user_card_list_drift(user_export: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards listed in a user's export but not owned by the user, and owned but not listed.

    ``user_export`` is the raw export, ``cards`` load_cards.  Users whose card-list text
    is present but does not decode get one 'unreadable_list' row.
    """
    users = user_export.select(
        "user_id", F.col("cards").alias("_cards_text"), decode_card_list(F.col("cards")).alias("cards")
    )
    listed = (
        users.select("user_id", F.explode(F.coalesce("cards", F.array().cast("array<bigint>"))).alias("card_id"))
        .distinct()
    )
    owned = cards.filter(F.col("user_id").isNotNull()).select("user_id", "card_id").join(
        users.select("user_id"), "user_id", "left_semi"
    )
    known = cards.select("card_id").withColumn("profile", F.lit(True))
    only_listed = (
        listed.join(owned, ["user_id", "card_id"], "left_anti")
        .join(known, "card_id", "left")
        .select("user_id", "card_id", F.lit("listed_not_owned").alias("kind"), F.coalesce("profile", F.lit(False)).alias("profile"))
    )
    only_owned = owned.join(listed, ["user_id", "card_id"], "left_anti").select(
        "user_id", "card_id", F.lit("owned_not_listed").alias("kind"), F.lit(True).alias("profile")
    )
    unreadable = users.filter(F.col("cards").isNull() & F.col("_cards_text").isNotNull()).select(
        "user_id", F.lit(None).cast("bigint").alias("card_id"), F.lit("unreadable_list").alias("kind"),
        F.lit(None).cast("boolean").alias("profile"),
    )
    return only_listed.unionByName(only_owned).unionByName(unreadable)


def orphan_transactions(tx: DataFrame, card_export: DataFrame) -> DataFrame:
    """Per card seen in transactions but absent from the profile export: volume and time range."""
    d = distinct_transactions(tx.select("seq", "card_id", "user_id", "ts", "value"))
    o = d.join(card_export.select("card_id"), "card_id", "left_anti")
    return o.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("value").alias("total_value"),
    )


def limit_reconciliation(running: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per card: rows, rows with both limits, disagreements beyond ``tolerance``, worst gap, first bad seq."""
    both = F.col("reported_available_limit").isNotNull() & F.col("running_available_limit").isNotNull()
    diff = F.abs(F.col("reported_available_limit") - F.col("running_available_limit"))
    bad = both & (diff > F.lit(tolerance))
    return running.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(both, 1).otherwise(0)).cast("bigint").alias("compared"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("mismatches"),
        F.max(F.when(both, diff)).alias("max_abs_diff"),
        F.min(F.when(bad, F.col("seq"))).alias("first_mismatch_seq"),
    )
