"""Feed parsing against a plain-Python reading of the same messages."""

import json
import math

import pytest

from cardsentry.sources import feed, tables

NUMBERS = ("value", "latitude", "longitude", "timestamp", "available_limit")


def _good(item):
    if not isinstance(item, dict):
        return False
    for k in ("card_id", "user_id"):
        if type(item.get(k)) is not int:
            return False
    for k in NUMBERS:
        v = item.get(k)
        if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
            return False
    if item.get("anomaly") is not None and not isinstance(item.get("anomaly"), bool):
        return False
    if item.get("anomaly_type") is not None and not isinstance(item.get("anomaly_type"), str):
        return False
    return True


def python_parse(messages):
    """(partition, offset, item_pos, card_id, value) of good items, and rejects by reason."""
    good, rejects = [], {}
    for p, o, v in messages:
        try:
            doc = json.loads(v) if v is not None else None
            ok = v is not None
        except ValueError:
            ok = False
        if not ok:
            rejects[(p, o)] = "invalid_json"
            continue
        items = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else None
        if items is None:
            rejects[(p, o)] = "not_object_or_array"
            continue
        for i, it in enumerate(items):
            if not _good(it):
                rejects[(p, o)] = "bad_item"
                break
            good.append((p, o, i, it["card_id"], float(it["value"])))
    return sorted(good), rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_matches_python(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    f = tables.read_feed(spark, d)
    msgs = f.filter("topic = 'Transactions'").select("msg_partition", "msg_offset", "msg_value").dropDuplicates(
        ["msg_partition", "msg_offset"]
    ).collect()
    good, rejects = python_parse([(r[0], r[1], r[2]) for r in msgs])
    got = sorted(
        (r.msg_partition, r.msg_offset, r.item_pos, r.card_id, r.value)
        for r in feed.parse_transactions(f).collect()
    )
    assert got == good
    got_rejects = {(r.msg_partition, r.msg_offset): r.reason for r in feed.rejected_messages(f).collect()}
    assert got_rejects == rejects


def test_parse_cases(spark):
    # Made-up messages covering the parser's edge cases.
    item = '{"card_id": 1, "user_id": 2, "value": 5.5, "latitude": 1, "longitude": 2, "timestamp": 100, "available_limit": 9}'
    bad = item.replace('"value": 5.5, ', "")
    values = [item, f"[{item}, {item}]", "[]", f"[{item}, {bad}, {item}]", "{bad", "5", "{'card_id': 1}", None]
    rows = [("Transactions", 0, i, None, v, None) for i, v in enumerate(values)]
    f = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, broker_time timestamp")
    counts = {r.msg_offset: r["count"] for r in feed.parse_transactions(f).groupBy("msg_offset").count().collect()}
    assert counts == {0: 1, 1: 2, 3: 1}
    rej = {r.msg_offset: (r.reason, r.item_pos, r.dropped_items) for r in feed.rejected_messages(f).collect()}
    assert rej == {
        3: ("bad_item", 1, 2),
        4: ("invalid_json", None, None),
        5: ("not_object_or_array", None, None),
        6: ("invalid_json", None, None),
        7: ("invalid_json", None, None),
    }


def test_only_whole_json_and_real_objects_count(spark):
    # Made-up, deliberately broken messages: text after the value, objects written as strings.
    item = '{"card_id": 1, "user_id": 2, "value": 5.5, "latitude": 1, "longitude": 2, "timestamp": 100, "available_limit": 9}'
    quoted = json.dumps(item)
    values = [
        f" {item}\n", f"{item} xyz", f"{item}{item}", f"[{item}] ]", f"{item} }}", f"{item}, {item}", f'{item}, "m": {item}',
        f"[{item}, {quoted}]", quoted, f"[[{item}]]", item.replace("5.5", "NaN"), "NaN", "", "[null]",
        item[:-1] + ', "anomaly_type": "a\\"b"}', f"[{item[:-1]}, \"note\": \"\\u00e9\"}}, {item}]", f"[{item}",
    ]
    rows = [("Transactions", 0, i, None, v, None) for i, v in enumerate(values)]
    rows += [("Alarms", 0, i, None, '{"alarm_type": "X", "alarm_time": 5, "card_id": 1}' + tail, None)
             for i, tail in enumerate(["", " ", " x", "{}", "}"])]
    f = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_key string, msg_value string, broker_time timestamp")
    good, rejects = python_parse([(0, i, v) for i, v in enumerate(values)])
    got = sorted((r.msg_partition, r.msg_offset, r.item_pos, r.card_id, r.value) for r in feed.parse_transactions(f).collect())
    assert got == good
    assert {(r.msg_partition, r.msg_offset): r.reason for r in feed.rejected_messages(f).collect()} == rejects
    assert sorted(r.msg_offset for r in feed.parse_alarms(f).collect()) == [0, 1]
