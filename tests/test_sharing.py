"""Shared cards, rings of users, rolling spend and alarm cases."""

import datetime as dt
from collections import defaultdict

from cardsentry.operators.cases import alarm_cases
from cardsentry.operators.sharing import USER_CARD_SHARING_SQL, card_sharing_rings
from cardsentry.operators.velocity import CARD_VELOCITY_PROFILE_SQL, card_velocity_profile
from cardsentry.plans import jobs
from tests.helpers import assert_same_rows, duck

START = dt.datetime(2024, 1, 1, 23, 30)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_shared_cards_match_reference_sql(spark, medium_dir):
    assert_same_rows(jobs.user_card_sharing(spark, medium_dir), duck(medium_dir, USER_CARD_SHARING_SQL))


def test_rolling_spend_matches_reference_sql(spark, medium_dir):
    assert_same_rows(jobs.card_velocity_profile(spark, medium_dir), duck(medium_dir, CARD_VELOCITY_PROFILE_SQL))


def test_a_window_is_open_at_its_far_end(spark):
    rows = [(1, 5, at(0), 10.0), (2, 5, at(3599), -4.0), (3, 5, at(3600), 1.5), (4, 5, at(3600), 2.5), (5, 5, at(86_400), None)]
    got = card_velocity_profile(spark.createDataFrame(rows, "seq long, card_id long, ts timestamp, value double"))
    assert sorted((r.seq, r.count_1h, r.spend_1h, r.count_24h, r.spend_24h) for r in got.collect()) == [
        (1, 1, 10.0, 1, 10.0), (2, 2, 10.0, 2, 10.0), (3, 3, 4.0, 4, 14.0), (4, 3, 4.0, 4, 14.0), (5, 1, 0.0, 4, 4.0),
    ]


def test_users_are_joined_through_others(spark):
    uses = [(10, 1), (10, 2), (20, 2), (20, 3), (30, 3), (7, 8), (8, 7), (10, 1)]
    got = card_sharing_rings(spark.createDataFrame(uses, "card_id long, user_id long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 3), (2, 1, 3, 3), (3, 1, 3, 3)]


def test_rings_of_the_tables_hold_all_users_of_a_card(spark, medium_dir):
    uses = duck(medium_dir, "SELECT DISTINCT card_id, user_id FROM (SELECT card_id, user_id FROM txn_history UNION ALL SELECT card_id, user_id FROM txn_recent)")
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for card, user in uses.itertuples(index=False):
        a, b = sorted([root(("user", user)), root(("card", card))])
        parent[b] = a
    rings = defaultdict(lambda: (set(), set()))
    for card, user in uses.itertuples(index=False):
        users, cards = rings[root(("user", user))]
        users.add(user)
        cards.add(card)
    expected = sorted((u, min(users), len(users), len(cards)) for users, cards in rings.values() if len(users) > 1 for u in users)
    assert sorted(map(tuple, jobs.card_sharing_rings(spark, medium_dir).collect())) == expected


def test_a_case_ends_after_a_gap(spark):
    alarms = [
        (5, at(0), "RapidTransactions", 1), (5, at(3600), "VeryHighValue", 2), (5, at(3600), "RapidTransactions", 2),
        (5, at(7201), "VeryHighValue", 2), (6, at(0), "VeryHighValue", 9),
    ]
    tx = spark.createDataFrame([(1, 10.0), (2, -3.0), (3, 99.0), (9, 5.0)], "seq long, value double")
    got = alarm_cases(spark.createDataFrame(alarms, "card_id long, alarm_time timestamp, alarm_type string, seq long"), tx)
    assert sorted(map(tuple, got.collect())) == [
        (5, at(0), at(3600), 3, ["RapidTransactions", "VeryHighValue"], 2, 7.0),
        (5, at(7201), at(7201), 1, ["VeryHighValue"], 1, -3.0),
        (6, at(0), at(0), 1, ["VeryHighValue"], 1, 5.0),
    ]


def test_every_alarm_is_in_one_case(spark, small_dir):
    found = jobs.alarm_cases(spark, small_dir).toPandas()
    assert found["alarms"].sum() == jobs.detect(spark, small_dir).count()
    for _, card in found.sort_values("case_start").groupby("card_id"):
        apart = card["case_start"].iloc[1:].reset_index(drop=True) - card["case_end"].iloc[:-1].reset_index(drop=True)
        assert (apart > dt.timedelta(hours=1)).all()
