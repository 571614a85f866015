"""Cards that several users have used, and the rings of users they join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.components import components

# Reference SQL (DuckDB dialect) over the raw tables, for tests.
USER_CARD_SHARING_SQL = """
WITH tx AS (
    SELECT DISTINCT ON (seq) card_id, user_id, ts FROM txn_history
    UNION ALL SELECT * FROM (SELECT DISTINCT ON (seq) card_id, user_id, ts FROM txn_recent)
), used AS (
    SELECT card_id, user_id, count(*) AS transactions, min(ts) AS first_ts, max(ts) AS last_ts FROM tx GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY card_id) AS card_users,
       CAST(sum(transactions) OVER (PARTITION BY card_id) AS BIGINT) AS card_transactions
FROM used QUALIFY card_users > 1
"""


def user_card_sharing(tx: DataFrame) -> DataFrame:
    """Each user's share in the use of every card that at least two users have used.

    ``tx`` are distinct transactions.  Rows are reduced to one per card and user before
    the users of a card meet, so a busy card costs no more than its number of users.
    """
    used = tx.groupBy("card_id", "user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    shared = used.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("card_users"), F.sum("transactions").alias("card_transactions")
    )
    return used.join(shared.where("card_users > 1"), "card_id").select(
        "card_id", "user_id", "transactions", "first_ts", "last_ts", "card_users", "card_transactions"
    )


def card_sharing_rings(tx: DataFrame) -> DataFrame:
    """Users joined, directly or through others, by cards they have used in common.

    Every user of a card is linked with the card's smallest user only, which joins the same
    users as linking all pairs.  Users who share no card are left out.
    """
    uses = tx.select("card_id", "user_id").distinct()
    first = uses.groupBy("card_id").agg(F.min("user_id").alias("first_user"))
    links = uses.join(first, "card_id").select(F.col("user_id").alias("a"), F.col("first_user").alias("b"))
    rings = components(links).select(F.col("node").alias("user_id"), F.col("root").alias("ring_id"))
    users = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_users"))
    cards = first.join(rings, F.col("first_user") == F.col("user_id")).groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_cards"))
    return rings.join(users.join(cards, "ring_id"), "ring_id").select("user_id", "ring_id", "ring_users", "ring_cards")
