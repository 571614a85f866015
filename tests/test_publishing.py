"""The publisher: each user's order, gapless offsets, and stops at any point."""

import pytest
from pyspark.sql import functions as F

from cardsentry.plans import publishing
from cardsentry.sources import tables


def test_stops_lose_repeat_and_reorder_nothing(spark, small_dir, tmp_path, monkeypatch):
    tx = tables.read_transactions(spark, small_dir)
    distinct = tx.select("seq").distinct().count()
    monkeypatch.setattr(publishing, "RANGE_ROWS", 200)
    entered = publishing.enter
    calls = []

    def stopping(*args):
        """Stops before every second entry in the ledger, when the batch is already written."""
        calls.append(args)
        if len(calls) % 2:
            raise InterruptedError
        entered(*args)

    monkeypatch.setattr(publishing, "enter", stopping)
    batches, stops = 0, 0
    while True:
        try:
            if not publishing.publish(tx, "history", str(tmp_path), 3, distinct // 4):
                break
        except InterruptedError:
            stops += 1
    assert stops >= 4
    monkeypatch.setattr(publishing, "enter", entered)
    assert publishing.publish(tx.limit(40), "later", str(tmp_path), 3) == 1
    records = publishing.published(spark, str(tmp_path)).toPandas()
    assert (records["source"] == "history").sum() == distinct == records.loc[records["source"] == "history", "seq"].nunique()
    for _, own in records.groupby("partition"):
        assert sorted(own["offset"]) == list(range(len(own)))
        assert own.sort_values("offset")[["source", "seq"]].apply(tuple, axis=1).is_monotonic_increasing
    assert (records.groupby("key")["partition"].nunique() == 1).all() and records["partition"].nunique() == 3
    with pytest.raises(ValueError):
        publishing.publish(tx, "history", str(tmp_path), 4)


def test_both_tables_are_read_back(spark, small_dir):
    found = publishing.transaction_publisher(spark, small_dir)
    both = [tables.read_transactions(spark, small_dir), tables.read_recent_transactions(spark, small_dir)]
    landed = [t.select(F.lit(n).alias("source"), "seq", "card_id", "ts", F.col("value").alias("amount")).distinct() for t, n in zip(both, ("txn_history", "txn_recent"), strict=True)]
    expected = landed[0].unionByName(landed[1])
    columns = expected.columns
    assert found.select(*columns).exceptAll(expected).isEmpty() and expected.exceptAll(found.select(*columns)).isEmpty()
