"""Approximate aggregates stay close to the exact ones and small in memory."""

from pyspark.sql import functions as F

from cardsentry.operators.approx import approx_cards_per_cell


def test_cards_per_cell(spark):
    # One cell with 20,000 cards, and many that see three.
    busy = F.col("id") < 20_000
    cell = F.when(busy, 0).otherwise(1 + F.floor((F.col("id") - 20_000) / 3))
    rows = spark.range(29_999).select(
        F.col("id").alias("seq"), F.when(busy, F.col("id")).otherwise(F.col("id") % 7).alias("card_id"),
        (cell * 0.01 + 0.005).alias("latitude"), F.lit(0.005).alias("longitude"),
    )
    found = approx_cards_per_cell(rows.union(rows))
    # Aggregates with buffers of fixed size would hold all registers of every cell.
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
    by_size = sorted((r["n"], r["approx_cards"]) for r in found.collect())
    assert len(by_size) == 3334 and set(by_size[:-1]) == {(3, 3)}
    assert by_size[-1][0] == 20_000 and abs(by_size[-1][1] - 20_000) < 1000
