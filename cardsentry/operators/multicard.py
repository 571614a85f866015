"""Multi-card distance: two cards of one user used too far apart for the time between them.

Per user, in arrival order, a history of at most ``history_size`` entries sorted by
event time is kept; an alarm empties it.  Because each alarm resets the history, an
alarm depends on all earlier alarms of the user, so this is a fold, not a window.

The fold runs where the data lives: rows are hash-partitioned by user and sorted by
(user, arrival) inside each partition, then one pass walks the rows with a bounded
per-user state.

A user with very many rows is cut into parts that are folded side by side.  A part first
assumes an empty history; where the part before it ends with another one, it is folded
again from there, until no start changes.  Histories are short and often emptied, so a
part's end seldom depends on its start and this takes few rounds, but the result is exact
however many it takes.
"""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig, ScaleConfig
from cardsentry.functions import workers
from cardsentry.operators.hotkeys import find_hot_keys
from cardsentry.plans.workspace import stored

# The fold runs inside Python workers; ship this module with the function.
workers.ship_with_functions(__name__)

EARTH_RADIUS_KM = 6371.0
ALARM_SCHEMA = (
    "seq bigint, user_id bigint, card_id bigint, ts_us bigint, card_id_2 bigint, lat1 double, lon1 double, "
    "lat2 double, lon2 double, time_diff_seconds double, distance_km double, estimated_speed_kmh double"
)
END_SCHEMA = "user_id bigint, part int, end string"
NO_HISTORY = "[]"
ARRIVAL = ["user_id", "seq", "card_id", "ts_us", "latitude", "longitude"]


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dlat = math.radians(lat2 - lat1)
    dlon = math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(a), math.sqrt(max(0.0, 1 - a)))


def round2(x: float) -> float:
    """Half-up rounding of the shortest decimal form, as Spark's round(x, 2) does."""
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def arrive(history: list[list], t: int, card: int, lat: float, lon: float, kmh: float, keep: int) -> tuple | None:
    """Enter an arrival into a user's history of [time in us, card, lat, lon], sorted by time.

    Where another card was too far away, the history is emptied and the alarm's card_id_2,
    lat2, lon2, seconds, km and km/h are returned.
    """
    at = len(history)  # after entries with an equal time
    while at > 0 and history[at - 1][0] > t:
        at -= 1
    history.insert(at, [t, card, lat, lon])
    for t2, card2, lat2, lon2 in history[:-1]:
        if card2 == card or t2 == t:
            continue
        seconds = abs(t - t2) / 1_000_000
        km = haversine(lat, lon, lat2, lon2)
        speed = km / (seconds / 3600)
        if speed >= kmh:
            history.clear()
            return card2, lat2, lon2, seconds, round2(km), round2(speed)
    del history[:-keep]
    return None


def _fold(kmh: float, keep: int):
    """Alarms of rows that are sorted by user (and part) and arrival.

    A row with a ``start`` is no arrival but the history that its part begins with.
    """

    def run(batches):
        key, last_seq, history = None, None, []
        for pdf in batches:
            out = []
            parts, starts = (pdf[c] if c in pdf else [None] * len(pdf) for c in ("part", "start"))
            for u, s, c, t, la, lo, part, start in zip(*[pdf[c].tolist() for c in ARRIVAL], parts, starts, strict=True):
                if (u, part) != key:
                    key, last_seq, history = (u, part), None, []
                if start is not None:
                    history = json.loads(start)
                elif s != last_seq:  # else a copy of the previous arrival
                    last_seq = s
                    if found := arrive(history, t, c, la, lo, kmh, keep):
                        out.append((s, u, c, t, found[0], la, lo, *found[1:]))
            if out:
                yield pd.DataFrame(out, columns=[
                    "seq", "user_id", "card_id", "ts_us", "card_id_2", "lat1", "lon1", "lat2", "lon2",
                    "time_diff_seconds", "distance_km", "estimated_speed_kmh",
                ])

    return run


def _ends(kmh: float, keep: int):
    """The history that each part ends with, as JSON."""

    def run(batches):
        key, history = None, []
        for pdf in batches:
            out = []
            for u, _, c, t, la, lo, part, start in zip(*[pdf[c].tolist() for c in ARRIVAL], pdf["part"].tolist(), pdf["start"], strict=True):
                if (u, part) != key:
                    if key:
                        out.append((*key, json.dumps(history)))
                    key, history = (u, part), []
                if start is not None:
                    history = json.loads(start)
                else:
                    arrive(history, t, c, la, lo, kmh, keep)
            yield pd.DataFrame(out, columns=["user_id", "part", "end"])
        if key:
            yield pd.DataFrame([(*key, json.dumps(history))], columns=["user_id", "part", "end"])

    return run


def _busy_users(rows: DataFrame, cfg: RuleConfig, order: tuple[str, ...], parts: int) -> DataFrame:
    """The fold of users that are cut into parts of consecutive arrivals."""
    ranged = rows.dropDuplicates(["seq"]).repartitionByRange(parts, "user_id", *order)
    placed = stored(ranged.withColumn("part", F.spark_partition_id()), "busy-users")
    key = ["user_id", "part"]

    def begun(starts: DataFrame) -> DataFrame:
        """The arrivals of the parts in ``starts``, each part after a row with its first history."""
        arrivals = placed.join(starts.select(*key), key, "left_semi").withColumn("start", F.lit(None).cast("string"))
        first = starts.select(*key, "start", *[F.lit(0).cast(t).alias(c) for c, t in placed.dtypes if c not in key])
        both = arrivals.unionByName(first).repartition(*key)
        return both.sortWithinPartitions(*key, F.col("start").isNull(), *order).select(*ARRIVAL, "part", "start")

    starts = stored(placed.select(*key).distinct().withColumn("start", F.lit(NO_HISTORY)), "busy-user-starts")
    changed, ends = starts, None
    before = F.lag("end", 1, NO_HISTORY).over(Window.partitionBy("user_id").orderBy("part"))
    while not changed.isEmpty():
        fresh = stored(begun(changed).mapInPandas(_ends(cfg.multi_card_kmh, cfg.history_size), END_SCHEMA), "busy-user-ends")
        ends = fresh if ends is None else stored(ends.join(fresh, key, "left_anti").unionByName(fresh), "busy-user-ends")
        wanted = stored(ends.select(*key, before.alias("start")), "busy-user-starts")
        changed = wanted.join(starts, [*key, "start"], "left_anti")
        starts = wanted
    return begun(starts).mapInPandas(_fold(cfg.multi_card_kmh, cfg.history_size), ALARM_SCHEMA)


def multi_card_distance(
    tx: DataFrame, cfg: RuleConfig = RuleConfig(), order: tuple[str, ...] = ("seq",), scale: ScaleConfig | None = None
) -> DataFrame:
    """Alarm when two cards of one user imply at least ``multi_card_kmh``; the history then resets.

    ``tx`` are transaction rows (copies allowed); rows without a position are left out.
    """
    scale = scale or ScaleConfig.from_session(tx.sparkSession)
    rows = tx.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "user_id", "seq", "card_id", F.unix_micros("ts").alias("ts_us"), "latitude", "longitude", *[c for c in order if c != "seq"]
    )
    busy, estimate = find_hot_keys(rows, "user_id", scale)
    users = tx.sparkSession.createDataFrame([(k,) for k in busy], "user_id bigint")
    usual = rows.join(users, "user_id", "left_anti") if busy else rows
    usual = usual.repartition("user_id").sortWithinPartitions("user_id", *order).select(*ARRIVAL)
    folded = usual.mapInPandas(_fold(cfg.multi_card_kmh, cfg.history_size), ALARM_SCHEMA)
    if busy:
        parts = max(1, math.ceil(estimate / scale.chunk_rows))
        folded = folded.unionByName(_busy_users(rows.join(users, "user_id", "left_semi"), cfg, order, parts))
    return folded.select(
        "seq", "user_id", "card_id", F.timestamp_micros("ts_us").alias("alarm_time"), "card_id_2", "lat1", "lon1",
        "lat2", "lon2", "time_diff_seconds", "distance_km", "estimated_speed_kmh",
    )
