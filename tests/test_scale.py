"""The chunked route for busy cards gives exactly the plain per-card result."""

import pytest
from pyspark.sql import functions as F

from cardsentry.config import ScaleConfig
from cardsentry.operators.hotkeys import sequence_features
from cardsentry.plans.detection import card_alarms
from cardsentry.sources import profiles, tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows

COLUMNS = ["seq", "card_id", "rn", "n", "prev_seq", "running_spend", "block_small", "window_no", "window_mean",
           "recent_mean", "baseline", "member_of", "history", "prev_pos"]


def test_chunked_hot_cards_equal_plain_windows(spark, medium_dir):
    tx = tables.read_transactions(spark, medium_dir)
    cards = profiles.load_cards(tables.read_card_export(spark, medium_dir))
    plain = sequence_features(tx, cards, scale=ScaleConfig(hot_key_rows=10**12))
    split = sequence_features(tx, cards, scale=ScaleConfig(hot_key_rows=200, chunk_rows=40))
    assert_same_rows(split.select(*COLUMNS), plain.select(*COLUMNS).toPandas())
    assert_same_rows(card_alarms(split), card_alarms(plain).toPandas())


def _differences(split, plain):
    """Rows whose position, block count, window or burst history differ, or that one side lacks."""
    exact = ["rn", "n", "prev_seq", "block_small", "window_no", "history"]
    near = ["running_spend", "recent_mean", "baseline"]
    a = split.select("seq", F.struct(*exact).alias("a"), *[F.col(c).alias(f"a_{c}") for c in near])
    b = plain.select("seq", F.struct(*exact).alias("b"), *[F.col(c).alias(f"b_{c}") for c in near])
    same = F.col("a").eqNullSafe(F.col("b"))
    for c in near:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        same = same & (x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= 1e-6 * (1 + F.abs(y)), F.lit(False)))
    return a.join(b, "seq", "full").filter(~same).count()


def test_one_card_of_many_rows_keeps_its_positions(spark):
    # More rows than the sample behind the range boundaries sees.
    i = F.col("id")
    tx = spark.range(0, 200_000, 1, 8).select(
        i.alias("seq"), F.lit(1).cast("bigint").alias("card_id"), F.lit(1).cast("bigint").alias("user_id"),
        F.timestamp_seconds(1_700_000_000 + i * 60 + i % 7 * 100).alias("ts"), (i % 251 - 5).cast("double").alias("value"),
        F.lit(10.0).alias("latitude"), F.lit(20.0).alias("longitude"), F.lit(5.0).alias("available_limit"),
    )
    plain = sequence_features(tx, None, scale=ScaleConfig(hot_key_rows=10**12))
    split = sequence_features(tx, None, scale=ScaleConfig(hot_key_rows=20_000, chunk_rows=5_000))
    assert _differences(split, plain) == 0


@pytest.mark.parametrize(("hot", "chunk"), [(5000, 1000), (2000, 700)])
def test_large_history_is_independent_of_the_split(spark, hot, chunk):
    tx = tables.read_transactions(spark, f"{data_root()}/sf0.1")
    plain = sequence_features(tx, None, scale=ScaleConfig(hot_key_rows=10**12))
    split = sequence_features(tx, None, scale=ScaleConfig(hot_key_rows=hot, chunk_rows=chunk))
    assert _differences(split, plain) == 0
