"""Hand-derived boundary cases on small made-up inputs, one card unless stated.

Times are seconds from the epoch, D is one day; the profile has avg_value 50 and
last activity at time 0 unless stated.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import rules
from cardsentry.operators.multicard import multi_card_distance
from cardsentry.operators.profiles import card_status, user_last_transaction
from cardsentry.schemas import CARDS, TXN_HISTORY

D = 86400
TXN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TXN_HISTORY.fields)


def tx_df(spark, rows):
    """rows: (t, value[, lon[, card[, lat[, limit]]]]) in arrival order; seq = position."""
    data = []
    for i, r in enumerate(rows):
        t, v = r[0], r[1]
        lon = r[2] if len(r) > 2 else 0.0
        card = r[3] if len(r) > 3 else 1
        lat = r[4] if len(r) > 4 else 0.0
        limit = r[5] if len(r) > 5 else 1000.0
        ts = dt.datetime.fromtimestamp(t, dt.timezone.utc)
        data.append((i, ts, float(v), card, 1, limit, lat, float(lon), False, None))
    return spark.createDataFrame(data, TXN_DDL)


def cards_df(spark, avg=50.0, last=0.0, cards=(1,)):
    last_ts = None if last is None else dt.datetime.fromtimestamp(last, dt.timezone.utc)
    data = [(c, 1, avg, None, None, 1000.0, None, None, last_ts, 0) for c in cards]
    return spark.createDataFrame(data, CARDS)


def times(df, col="alarm_time"):
    return sorted(int(r[0].timestamp()) for r in df.select(col).collect())


def test_rapid_gap_of_exactly_ten_is_silent(spark):
    tx = tx_df(spark, [(0, 500), (9, 500), (19, 500), (5, 500)])
    assert times(rules.rapid_transactions(tx)) == [5, 9]


def test_pin_pair_broken_by_large_amount(spark):
    tx = tx_df(spark, [(0, 99), (299, -5), (599, 50), (600, 100)])
    assert times(rules.pin_avoidance(tx)) == [299]


def test_impossible_travel_on_equator(spark):
    tx = tx_df(spark, [(0, 500, 0.0), (3600, 500, 9.0), (7200, 500, 17.0), (7200, 500, 90.0)])
    out = rules.impossible_travel(tx).collect()
    assert [int(r.alarm_time.timestamp()) for r in out] == [3600]
    assert out[0].distance_km == pytest.approx(1000.75, abs=0.01)


def test_block_of_ten_fires_once(spark):
    small = set(range(0, 5)) | set(range(10, 14)) | set(range(20, 29))
    tx = tx_df(spark, [(i, 50 if i in small else 100) for i in range(29)])
    out = rules.many_transactions_no_pin(tx).collect()
    assert [(int(r.alarm_time.timestamp()), r["count"]) for r in out] == [(9, 5)]


def test_ten_times_average_fires_twice_in_overlapping_windows(spark):
    tx = tx_df(spark, [(i, 1000 if i == 15 else 50) for i in range(30)])
    out = rules.ten_times_average(tx, cards_df(spark)).collect()
    assert sorted(r.average for r in out) == pytest.approx([50.0, 97.5])


def test_ten_times_average_once_below_second_baseline(spark):
    tx = tx_df(spark, [(i, 500 if i == 15 else 50) for i in range(30)])
    out = rules.ten_times_average(tx, cards_df(spark)).collect()
    assert [r.average for r in out] == pytest.approx([50.0])


def test_ten_times_average_without_profile(spark):
    tx = tx_df(spark, [(i, 500 if i == 25 else 50) for i in range(30)])
    out = rules.ten_times_average(tx, None).collect()
    assert [(r.window_no, r.average) for r in out] == [(1, pytest.approx(50.0))]


def test_dormant_burst_fires_three_times(spark):
    tx = tx_df(spark, [(31 * D + d, 10) for d in (0, 3600, 7200, 20000, 20001)])
    out = rules.dormant_card_activity(tx, cards_df(spark)).orderBy("seq").collect()
    assert [r.transactions_in_burst for r in out] == [2, 3, 3]
    assert {int(r.burst_start.timestamp()) for r in out} == {31 * D}


def test_dormant_thirty_days_is_not_dormant(spark):
    tx = tx_df(spark, [(30 * D, 10), (30 * D + 60, 10)])
    assert rules.dormant_card_activity(tx, cards_df(spark)).count() == 0


def test_dormant_first_gap_hides_later_burst(spark):
    tx = tx_df(spark, [(31 * D, 10)] + [(62 * D + s, 10) for s in (0, 60, 120, 180)])
    out = rules.dormant_card_activity(tx, cards_df(spark)).collect()
    assert [(int(r.alarm_time.timestamp()), r.transactions_in_burst) for r in out] == [(62 * D, 4)]


def test_multi_card_reset_silences_the_middle(spark):
    tx = tx_df(spark, [(0, 10, 0.0, 1), (60, 10, 9.0, 2), (120, 10, 0.0, 1), (180, 10, 9.0, 2)])
    assert times(multi_card_distance(tx)) == [60, 180]


def test_multi_card_late_row_skips_newest_entry(spark):
    tx = tx_df(spark, [(100, 10, 0.0, 1), (50, 10, 9.0, 2)])
    assert multi_card_distance(tx).count() == 0


def test_amount_thresholds(spark):
    tx = tx_df(spark, [(0, -0.01), (1, 0), (2, 9999.99), (3, 10000)])
    assert times(rules.negative_transactions(tx)) == [0]
    assert times(rules.very_high_value(tx)) == [3]


def test_limit_epsilon(spark):
    tx = tx_df(spark, [(0, 10, 0.0, 1, 0.0, 0.001), (1, 10, 0.0, 1, 0.0, 0.002), (2, 10, 0.0, 1, 0.0, None)])
    assert times(rules.limit_exceeded(tx)) == [0]


def test_card_status_thirty_days_is_dormant(spark):
    as_of = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    last = (as_of - dt.timedelta(days=30)).timestamp()
    out = card_status(cards_df(spark, last=last), as_of).first()
    assert out.dormant and out.days_idle == pytest.approx(30.0)


def test_user_last_transaction_tie_goes_to_lower_card(spark):
    snap = cards_df(spark, last=1000.0, cards=(5, 3))
    out = user_last_transaction(snap).first()
    assert out.card_id == 3


def test_duplicate_seq_counts_once(spark):
    tx = tx_df(spark, [(0, -1), (5, -1)])
    doubled = tx.unionByName(tx.filter(F.col("seq") == 0))
    assert rules.negative_transactions(doubled).count() == 2
    assert times(rules.rapid_transactions(doubled)) == [5]
