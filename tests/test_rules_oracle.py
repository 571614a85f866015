"""Each alarm rule against its reference SQL (DuckDB) over whole tables."""

import pytest

from cardsentry.operators import rules
from cardsentry.operators import rules_sql as R
from cardsentry.operators.sequence import card_features
from cardsentry.sources import profiles, tables
from tests.helpers import assert_same_rows, duck

CASES = [
    ("negative", R.NEGATIVE_TRANSACTIONS_SQL),
    ("very_high", R.VERY_HIGH_VALUE_SQL),
    ("limit", R.LIMIT_EXCEEDED_SQL),
    ("rapid", R.RAPID_TRANSACTIONS_SQL),
    ("pin", R.PIN_AVOIDANCE_SQL),
    ("out_of_order", R.OUT_OF_ORDER_ROWS_SQL),
    ("legs", R.TRAVEL_LEGS_SQL),
    ("travel", R.IMPOSSIBLE_TRAVEL_SQL),
    ("blocks", R.MANY_TRANSACTIONS_NO_PIN_SQL),
    ("baselines", R.SPENDING_BASELINES_SQL),
    ("ten_times", R.TEN_TIMES_AVERAGE_SQL),
    ("dormant", R.DORMANT_CARD_ACTIVITY_SQL),
    ("running", R.RUNNING_AVAILABLE_LIMIT_SQL),
    ("load_cards", R.LOAD_CARDS_SQL),
]


@pytest.fixture(scope="module")
def inputs(spark, medium_dir):
    tx = tables.read_transactions(spark, medium_dir)
    cards = profiles.load_cards(tables.read_card_export(spark, medium_dir))
    return tx, cards, card_features(tx, cards).cache()


def _run(name, tx, cards, f):
    return {
        "negative": lambda: rules.negative_transactions(tx),
        "very_high": lambda: rules.very_high_value(tx),
        "limit": lambda: rules.limit_exceeded(tx),
        "rapid": lambda: rules.rapid_transactions(tx, features=f),
        "pin": lambda: rules.pin_avoidance(tx, features=f),
        "out_of_order": lambda: rules.out_of_order_rows(tx, features=f),
        "legs": lambda: rules.travel_legs(tx, features=f),
        "travel": lambda: rules.impossible_travel(tx, features=f),
        "blocks": lambda: rules.many_transactions_no_pin(tx, features=f),
        "baselines": lambda: rules.spending_baselines(tx, cards, features=f),
        "ten_times": lambda: rules.ten_times_average(tx, cards, features=f),
        "dormant": lambda: rules.dormant_card_activity(tx, cards, features=f),
        "running": lambda: rules.running_available_limit(tx, cards, features=f),
        "load_cards": lambda: cards,
    }[name]()


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rule_matches_reference_sql(inputs, medium_dir, name, sql):
    tx, cards, f = inputs
    assert_same_rows(_run(name, tx, cards, f), duck(medium_dir, sql))
