"""Rolling counts and spend of each card over the last hour and the last day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
# Exact sums, so that the difference of two of them is exact as well.
MONEY = "decimal(38,12)"

# Reference SQL (DuckDB dialect) over the raw table, for tests.
CARD_VELOCITY_PROFILE_SQL = """
WITH tx AS (SELECT DISTINCT ON (seq) seq, card_id, ts, value FROM txn_history)
SELECT seq, card_id, ts,
       count(*) OVER hour AS count_1h, coalesce(sum(value) FILTER (value >= 0) OVER hour, 0) AS spend_1h,
       count(*) OVER day AS count_24h, coalesce(sum(value) FILTER (value >= 0) OVER day, 0) AS spend_24h
FROM tx WINDOW
    hour AS (PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW),
    day AS (PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""


def card_velocity_profile(tx: DataFrame) -> DataFrame:
    """Per distinct transaction: its card's count and spend in the 1 h and 24 h up to its event time.

    Transactions of the same instant are in each other's windows; negative amounts count but
    are not spent.  A card is cut into calendar days, each with a copy of the day before,
    so a busy card spreads over many tasks.  Each window is the running total now less the
    running total when the window began, which takes one pass however full the windows are.
    """
    at = F.unix_micros("ts")
    copies = F.explode(F.array(F.lit(0), F.lit(1)))
    rows = (
        tx.select("seq", "card_id", "ts", at.alias("at"), F.when(F.col("value") >= 0, F.col("value").try_cast(MONEY)).alias("spent"), copies.alias("later"))
        .withColumn("day", F.floor(F.col("at") / DAY) + F.col("later"))
    )
    by_time = Window.partitionBy("card_id", "day").orderBy("at")

    def until(back: int) -> tuple[Column, Column]:
        earlier = by_time.rangeBetween(Window.unboundedPreceding, -back)
        return F.count("at").over(earlier), F.coalesce(F.sum("spent").over(earlier), F.lit(0).cast(MONEY))

    (n, spend), (n_hour, spend_hour), (n_day, spend_day) = until(0), until(HOUR), until(DAY)
    totals = rows.select(
        "seq", "card_id", "ts", "later",
        (n - n_hour).alias("count_1h"), (spend - spend_hour).cast("double").alias("spend_1h"),
        (n - n_day).alias("count_24h"), (spend - spend_day).cast("double").alias("spend_24h"),
    )
    return totals.where("later = 0").drop("later")
