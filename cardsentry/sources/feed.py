"""Decode the broker feed: route topics, parse transaction and alarm messages.

A feed row is one broker message (topic, msg_partition, msg_offset, msg_key,
msg_value, broker_time).  Redelivered messages repeat a (topic, partition, offset)
and count once.  Everything here is built-in JSON functions and higher-order array
functions; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.numbers import epoch_seconds_to_ts

TRANSACTIONS_TOPIC = "Transactions"
ALARMS_TOPIC = "Alarms"

# Strict JSON, except that the tokens NaN, Infinity and -Infinity are numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_TX_NUMBER_FIELDS = ("value", "latitude", "longitude", "timestamp", "available_limit")

MESSAGE_COLUMNS = ["topic", "msg_partition", "msg_offset", "broker_time", "msg_value"]


# ---------------------------------------------------------------- variant typing
def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    t = _vtype(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def variant_long(v: Column) -> Column:
    """A JSON integer as bigint; NULL for anything else (7.0, "7", null, missing)."""
    return F.when(_vtype(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))


def variant_double(v: Column) -> Column:
    """A JSON number as double (NaN and Infinity included); NULL for anything else."""
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double"))


def variant_string(v: Column) -> Column:
    return F.when(_vtype(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def variant_boolean(v: Column) -> Column:
    return F.when(_vtype(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def _absent(v: Column) -> Column:
    """Missing key (SQL NULL) or JSON null."""
    return v.isNull() | (_vtype(v) == F.lit("VOID"))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


# ---------------------------------------------------------------- routing
def route_feed(feed: DataFrame, with_alarms: bool = True) -> DataFrame:
    """The Transactions topic and, optionally, the Alarms topic; each message once.

    Topic names match exactly (case and white space as written).  The filter is pushed
    into the scan; the de-duplication aggregates partially before it shuffles.
    """
    topics = [TRANSACTIONS_TOPIC, ALARMS_TOPIC] if with_alarms else [TRANSACTIONS_TOPIC]
    return (
        feed.filter(F.col("topic").isin(*topics))
        .select(*MESSAGE_COLUMNS)
        .dropDuplicates(["topic", "msg_partition", "msg_offset"])
    )


def from_records(records: DataFrame) -> DataFrame:
    """Records as a broker hands them over (binary key and value), in the columns of a landed feed."""
    return records.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
    )


def topic_messages(feed: DataFrame, topic: str) -> DataFrame:
    """One topic's messages, a redelivered message once."""
    return (
        feed.filter(F.col("topic") == F.lit(topic))
        .select(*MESSAGE_COLUMNS)
        .dropDuplicates(["msg_partition", "msg_offset"])
    )


# ---------------------------------------------------------------- whole JSON texts
def is_one_json_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value (false for NULL).

    The parser stops after a complete value and ignores what follows.  So the text is
    read as the first element of an array whose second one is the text's own hash, a
    number that the text can't hold: anything else after the value moves or loses it.
    """
    end = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>", JSON_OPTIONS)
    return F.coalesce(F.array_position(pair, end) == 2, F.lit(False))


def _opens_with(text: Column, bracket: str) -> Column:
    return text.rlike(rf"^\s*\{bracket}")


# ---------------------------------------------------------------- transactions
# One JSON parse per item: typed fields for the values (a quoted number, a float card
# id or a missing key parse to NULL), variants only where "missing or null" must be
# told apart from "wrong type".
_TX_ITEM_SCHEMA = (
    "struct<card_id: bigint, user_id: bigint, value: double, latitude: double, longitude: double, "
    "timestamp: double, available_limit: double, anomaly: variant, anomaly_type: variant>"
)
MESSAGE_KEY = ["msg_partition", "msg_offset"]


def _item_texts(v: Column) -> Column:
    """The elements of a JSON array as texts; an element that is a string becomes NULL.

    A string that holds an object needs escaped quotes, so only messages with a
    backslash pay for the typed reading that tells the two apart.
    """
    texts = F.from_json(v, "array<string>", JSON_OPTIONS)
    typed = F.from_json(v, "array<variant>", JSON_OPTIONS)
    unquoted = F.zip_with(texts, typed, lambda text, x: F.when(_vtype(x) != F.lit("STRING"), text))
    return F.when(v.contains("\\"), unquoted).otherwise(texts)


def _item_good(p: Column, item: Column) -> Column:
    anomaly_ok = _absent(p["anomaly"]) | (_vtype(p["anomaly"]) == F.lit("BOOLEAN"))
    type_ok = _absent(p["anomaly_type"]) | (_vtype(p["anomaly_type"]) == F.lit("STRING"))
    good = _opens_with(item, "{") & p["card_id"].isNotNull() & p["user_id"].isNotNull()
    for name in _TX_NUMBER_FIELDS:
        good = good & _finite(p[name])
    return F.coalesce(good & anomaly_ok & type_ok, F.lit(False))


def decode_transaction_messages(messages: DataFrame) -> DataFrame:
    """Each message with its typed ``items`` and ``first_bad``, for batches and streams alike.

    ``is_json`` tells whether the message is one JSON value, ``items`` is NULL unless that
    is an object or an array, and ``first_bad`` is the position (from 1) of the first
    bad item, 0 when all are good.  The items stay inside the message's row, so nothing
    is copied per item and no window is needed.
    """
    v = F.col("msg_value")
    texts = F.when(F.col("is_json") & _opens_with(v, "{"), F.array(v)).when(
        F.col("is_json") & _opens_with(v, "["), _item_texts(v)
    )
    return (
        messages.select(*MESSAGE_KEY, "broker_time", "msg_value")
        .withColumn("is_json", is_one_json_value(v))
        .withColumn("_texts", texts)
        .withColumn("_parsed", F.transform("_texts", lambda x: F.struct(
            x.alias("text"), F.from_json(x, _TX_ITEM_SCHEMA, JSON_OPTIONS).alias("p"))))
        .withColumn("first_bad", F.array_position(
            F.transform("_parsed", lambda e: _item_good(e["p"], e["text"])), F.lit(False)))
        .withColumn("items", F.col("_parsed.p"))
        .drop("_texts", "_parsed")
    )


def good_items(first_bad: Column, items: Column) -> Column:
    """How many items stand before the first bad one."""
    return F.when(items.isNull(), 0).when(first_bad == 0, F.size(items)).otherwise(first_bad - 1)


def _item_seq(partition: Column, offset: Column, pos: Column) -> Column:
    return (F.shiftleft(partition.cast("bigint"), 32) + offset) * F.lit(1024) + pos.cast("bigint")


def transactions_of(decoded: DataFrame) -> DataFrame:
    """Typed rows of the items before each message's first bad item."""
    kept = F.slice("items", F.lit(1), good_items(F.col("first_bad"), F.col("items")).cast("int"))
    p = F.col("p")
    return decoded.select(*MESSAGE_KEY, "broker_time", F.posexplode(kept).alias("item_pos", "p")).select(
        _item_seq(F.col("msg_partition"), F.col("msg_offset"), F.col("item_pos")).alias("seq"),
        "msg_partition",
        "msg_offset",
        F.col("item_pos").cast("int").alias("item_pos"),
        "broker_time",
        epoch_seconds_to_ts(p["timestamp"]).alias("ts"),
        p["value"].alias("value"),
        p["card_id"].alias("card_id"),
        p["user_id"].alias("user_id"),
        p["available_limit"].alias("available_limit"),
        p["latitude"].alias("latitude"),
        p["longitude"].alias("longitude"),
        variant_boolean(p["anomaly"]).alias("anomaly"),
        variant_string(p["anomaly_type"]).alias("anomaly_type"),
    )


REJECT_COLUMNS = ["msg_partition", "msg_offset", "broker_time", "reason", "item_pos", "dropped_items", "msg_value"]


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Messages that lose items: not JSON, not an object or array, or with a bad item."""
    bad_item = F.col("first_bad") > 0
    reason = (
        F.when(~F.col("is_json"), "invalid_json").when(F.col("items").isNull(), "not_object_or_array")
        .when(bad_item, "bad_item")
    )
    return decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "broker_time", "reason",
        F.when(bad_item, F.col("first_bad") - 1).cast("int").alias("item_pos"),
        F.when(bad_item, F.size("items") - F.col("first_bad") + 1).cast("int").alias("dropped_items"),
        "msg_value",
    )


def parse_transactions(feed: DataFrame) -> DataFrame:
    """Transactions topic to typed transaction rows, stopping at each message's first bad item.

    seq = (msg_partition * 2^32 + msg_offset) * 1024 + item_pos, so ascending seq is
    arrival order within a partition.
    """
    return transactions_of(decode_transaction_messages(topic_messages(feed, TRANSACTIONS_TOPIC)))


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Quarantine: Transactions messages that parse_transactions does not yield completely."""
    return rejects_of(decode_transaction_messages(topic_messages(feed, TRANSACTIONS_TOPIC)))


# ---------------------------------------------------------------- alarms
_ALARM_LONGS = ("user_id", "count", "transactions_in_burst", "card_id_2")
_ALARM_DOUBLES = (
    "value",
    "card_limit",
    "previous_value",
    "current_value",
    "distance_km",
    "time_diff_sec",
    "estimated_speed_kmh",
    "average",
    "lat1",
    "lon1",
    "lat2",
    "lon2",
    "time_diff_seconds",
)
_ALARM_TIMES = ("previous_transaction_time", "current_transaction_time", "burst_start")
_ALARM_LOCATIONS = ("current_location", "previous_location")
_ALARM_SCHEMA = (
    "struct<alarm_type: variant, alarm_time: variant, card_id: variant, "
    + ", ".join(f"{n}: variant" for n in _ALARM_LONGS + _ALARM_DOUBLES + _ALARM_TIMES + _ALARM_LOCATIONS)
    + ">"
)


def _location(v: Column) -> Column:
    lat = F.try_variant_get(v, "$.lat", "variant")
    lon = F.try_variant_get(v, "$.lon", "variant")
    return F.when(
        _vtype(v).startswith("OBJECT"),
        F.struct(variant_double(lat).alias("lat"), variant_double(lon).alias("lon")),
    )


def decode_alarm_messages(messages: DataFrame) -> DataFrame:
    """Alarms messages to the wide alarm record plus ``valid`` (object with card, time, type)."""
    v = F.col("msg_value")
    p = F.from_json(v, _ALARM_SCHEMA, JSON_OPTIONS)
    is_object = _opens_with(v, "{") & is_one_json_value(v)
    card_id = variant_long(p["card_id"])
    alarm_seconds = variant_double(p["alarm_time"])
    alarm_type = variant_string(p["alarm_type"])
    valid = is_object & card_id.isNotNull() & _finite(alarm_seconds) & alarm_type.isNotNull()
    return messages.select(
        "msg_partition",
        "msg_offset",
        "broker_time",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        alarm_type.alias("alarm_type"),
        epoch_seconds_to_ts(F.when(_finite(alarm_seconds), alarm_seconds)).alias("alarm_time"),
        card_id.alias("card_id"),
        variant_long(p["user_id"]).alias("user_id"),
        variant_double(p["value"]).alias("value"),
        variant_double(p["card_limit"]).alias("card_limit"),
        *[epoch_seconds_to_ts(F.when(_finite(variant_double(p[n])), variant_double(p[n]))).alias(n) for n in _ALARM_TIMES[:2]],
        variant_double(p["previous_value"]).alias("previous_value"),
        variant_double(p["current_value"]).alias("current_value"),
        *[_location(p[n]).alias(n) for n in _ALARM_LOCATIONS],
        *[variant_double(p[n]).alias(n) for n in ("distance_km", "time_diff_sec", "estimated_speed_kmh")],
        variant_long(p["count"]).alias("count"),
        variant_double(p["average"]).alias("average"),
        epoch_seconds_to_ts(F.when(_finite(variant_double(p["burst_start"])), variant_double(p["burst_start"]))).alias(
            "burst_start"
        ),
        variant_long(p["transactions_in_burst"]).alias("transactions_in_burst"),
        variant_long(p["card_id_2"]).alias("card_id_2"),
        *[variant_double(p[n]).alias(n) for n in ("lat1", "lon1", "lat2", "lon2", "time_diff_seconds")],
    )


def parse_alarms(feed: DataFrame) -> DataFrame:
    """Alarms topic to the wide alarm schema; messages without card, time or type are dropped."""
    return decode_alarm_messages(topic_messages(feed, ALARMS_TOPIC)).filter("valid").drop("valid")
