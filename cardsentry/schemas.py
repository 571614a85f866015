"""Declared schemas of the input tables, the feed and the wide alarm record."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

TXN_HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("available_limit", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)
TXN_COLUMNS = [f.name for f in TXN_HISTORY.fields]

# Transactions that landed later carry no labels.
TXN_RECENT = T.StructType(TXN_HISTORY.fields[:-2])

# A record as a broker hands it over.
BROKER_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TXN_FEED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

CARD_EXPORT = T.StructType(
    [T.StructField("card_id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "user_id",
            "avg_value",
            "std_dev",
            "credit_limit",
            "available_limit",
            "last_lat",
            "last_lon",
            "last_transaction_time",
            "transaction_count",
        )
    ]
)

USER_EXPORT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cards", T.StringType()),
        T.StructField("last_lat", T.StringType()),
        T.StructField("last_lon", T.StringType()),
    ]
)

CARDS = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("std_dev", T.DoubleType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("available_limit", T.DoubleType()),
        T.StructField("last_lat", T.DoubleType()),
        T.StructField("last_lon", T.DoubleType()),
        T.StructField("last_transaction_time", T.TimestampType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)
CARD_COLUMNS = [f.name for f in CARDS.fields]

# The wide alarm record: every rule fills the fields of its own type, the rest stay NULL.
ALARM_FIELDS = [
    ("alarm_type", T.StringType()),
    ("alarm_time", T.TimestampType()),
    ("card_id", T.LongType()),
    ("seq", T.LongType()),
    ("user_id", T.LongType()),
    ("value", T.DoubleType()),
    ("card_limit", T.DoubleType()),
    ("previous_transaction_time", T.TimestampType()),
    ("current_transaction_time", T.TimestampType()),
    ("previous_value", T.DoubleType()),
    ("current_value", T.DoubleType()),
    ("current_location", LOCATION),
    ("previous_location", LOCATION),
    ("distance_km", T.DoubleType()),
    ("time_diff_sec", T.DoubleType()),
    ("estimated_speed_kmh", T.DoubleType()),
    ("count", T.LongType()),
    ("average", T.DoubleType()),
    ("window_no", T.LongType()),
    ("burst_start", T.TimestampType()),
    ("transactions_in_burst", T.LongType()),
    ("card_id_2", T.LongType()),
    ("lat1", T.DoubleType()),
    ("lon1", T.DoubleType()),
    ("lat2", T.DoubleType()),
    ("lon2", T.DoubleType()),
    ("time_diff_seconds", T.DoubleType()),
]
ALARM = T.StructType([T.StructField(n, t) for n, t in ALARM_FIELDS])
ALARM_COLUMNS = [n for n, _ in ALARM_FIELDS]

# Alarm type names, in the order the detection job lists its rules.
ALARM_TYPES = [
    "NegativeTransaction",
    "VeryHighValue",
    "LimitExceeded",
    "RapidTransactions",
    "PinAvoidance",
    "ImpossibleTravel",
    "ManyTransactionsNoPin",
    "TransactionTenTimesTheAverage",
    "DormantCardActivity",
    "MultiCardDistance",
]

# Payload of a parsed alarm message (parse_alarms): the wide record minus our own
# bookkeeping columns (seq, window_no), plus the message coordinates.
PARSED_ALARM_COLUMNS = ["msg_partition", "msg_offset", "broker_time"] + [
    n for n in ALARM_COLUMNS if n not in ("seq", "window_no")
]
