"""Approximate aggregates for very large histories (mergeable sketches, one pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.time import local_time
from cardsentry.operators.monitor import grid_cells
from cardsentry.sources.tables import distinct_transactions

QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per card: exact count and approximate 50th, 90th and 99th percentile of the amounts.

    The rank error is at most n / accuracy, so small cards get exact order statistics.
    """
    d = distinct_transactions(tx.select("seq", "card_id", "value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "card_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_cards_per_cell(tx: DataFrame, cell_deg: float = 0.01, precision: int = 14) -> DataFrame:
    """Per map cell: exact transaction count and a HyperLogLog estimate of distinct cards.

    Most cells see few cards, so the sketches are of the kind that grows with its content: one
    with all its 2^precision registers takes 13 kB from the first card on.
    """
    d = distinct_transactions(
        tx.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            "seq", "card_id", "latitude", "longitude"
        )
    )
    return grid_cells(d, cell_deg).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("card_id", precision)).alias("approx_cards")
    )


def approx_active_cards_per_day(tx: DataFrame, tz: str = "UTC", rsd: float = 0.01) -> DataFrame:
    """Per local calendar day: exact transactions and estimated distinct cards and users."""
    d = distinct_transactions(tx.select("seq", "card_id", "user_id", "ts"))
    return d.groupBy(F.to_date(local_time("ts", tz)).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("card_id", rsd).alias("approx_cards"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )
