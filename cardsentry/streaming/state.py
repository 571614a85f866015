"""The keyed state machine behind the sequence and count-window rules, for transactions that come bit by bit.

Every transaction is taken twice: keyed ("card", card_id) for the card rules and
("user", user_id) for the multi-card rule.  Per key the state is small and bounded: the
previous arrival, the previous positioned arrival, the running block count, the last
window_size - 1 rows, the carried baseline, the history of the five greatest times (card) or
the five latest-by-time entries (user).

The stored states of the touched keys are read together with the new rows, so a task holds one
state and one batch of rows at a time, however many rows a key has.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.functions import workers
from cardsentry.operators.multicard import arrive, haversine, round2

# The fold runs inside Python workers; ship this module with the function.
workers.ship_with_functions(__name__)

US = 1_000_000

OUTPUT_FIELDS = [
    ("alarm_type", "string"), ("alarm_time_us", "bigint"), ("card_id", "bigint"), ("seq", "bigint"),
    ("user_id", "bigint"), ("previous_transaction_time_us", "bigint"), ("current_transaction_time_us", "bigint"),
    ("previous_value", "double"), ("current_value", "double"), ("value", "double"), ("cur_lat", "double"),
    ("cur_lon", "double"), ("prev_lat", "double"), ("prev_lon", "double"), ("distance_km", "double"),
    ("time_diff_sec", "double"), ("estimated_speed_kmh", "double"), ("count", "bigint"), ("average", "double"),
    ("window_no", "bigint"), ("burst_start_us", "bigint"), ("transactions_in_burst", "bigint"),
    ("card_id_2", "bigint"), ("lat1", "double"), ("lon1", "double"), ("lat2", "double"), ("lon2", "double"),
    ("time_diff_seconds", "double"), ("arrival_us", "bigint"),
]


def none_if_missing(x):
    return None if x is None or x != x else x


class CardMachine:
    """Card rules (rapid, PIN, travel, small-amount blocks, ten times the average, dormant)."""

    def __init__(self, cfg: RuleConfig, state: dict | None, rules: set[str]):
        self.cfg, self.rules = cfg, rules
        self.s = state or {"n": 0, "prev": None, "pos": None, "blk": 0, "buf": [], "carry": None, "hist": None, "last": None}

    def step(self, r: dict, out: list) -> None:
        cfg, s = self.cfg, self.s
        seq, ts, v, card = r["seq"], r["ts_us"], r["value"], r["card_id"]
        lat, lon = none_if_missing(r["latitude"]), none_if_missing(r["longitude"])
        if s["hist"] is None:
            seed = none_if_missing(r["profile_last_us"])
            s["hist"] = [int(seed)] if seed is not None else []
        rn = s["n"]
        base = {"card_id": card, "seq": seq, "alarm_time_us": ts, "arrival_us": r["arrival_us"]}
        prev = s["prev"]
        if prev is not None:
            dt = (ts - prev[1]) / US
            if "RapidTransactions" in self.rules and dt < cfg.rapid_seconds:
                out.append({**base, "alarm_type": "RapidTransactions", "previous_transaction_time_us": prev[1],
                            "current_transaction_time_us": ts})
            if "PinAvoidance" in self.rules and v < cfg.pin_amount and prev[2] < cfg.pin_amount and dt < cfg.pin_seconds:
                out.append({**base, "alarm_type": "PinAvoidance", "previous_transaction_time_us": prev[1],
                            "current_transaction_time_us": ts, "previous_value": prev[2], "current_value": v})
        if lat is not None and lon is not None:
            pp = s["pos"]
            if pp is not None and "ImpossibleTravel" in self.rules:
                dt = (ts - pp[1]) / US
                if dt > 0:
                    km = haversine(pp[2], pp[3], lat, lon)
                    speed = km / (dt / 3600.0)
                    if speed >= cfg.travel_kmh:
                        out.append({**base, "alarm_type": "ImpossibleTravel", "cur_lat": lat, "cur_lon": lon,
                                    "prev_lat": pp[2], "prev_lon": pp[3], "distance_km": round2(km),
                                    "time_diff_sec": dt, "estimated_speed_kmh": round2(speed)})
            s["pos"] = [seq, ts, lat, lon]
        # Tumbling blocks.
        if rn % cfg.block_size == 0:
            s["blk"] = 0
        s["blk"] += 1 if v < cfg.block_amount else 0
        if rn % cfg.block_size == cfg.block_size - 1 and s["blk"] >= cfg.block_min_count and "ManyTransactionsNoPin" in self.rules:
            out.append({**base, "alarm_type": "ManyTransactionsNoPin", "count": s["blk"]})
        # Sliding windows.
        members = s["buf"] + [[seq, ts, v, r["arrival_us"]]]
        size, slide = cfg.window_size, cfg.window_slide
        if rn >= size - 1 and (rn - (size - 1)) % slide == 0:
            k = (rn - (size - 1)) // slide
            avg = none_if_missing(r["profile_avg"])
            baseline = s["carry"] if s["carry"] is not None else avg
            if baseline is not None and "TransactionTenTimesTheAverage" in self.rules:
                for m_seq, m_ts, m_v, m_arrival in members:
                    if m_v >= cfg.average_factor * baseline:
                        out.append({"card_id": card, "seq": m_seq, "alarm_time_us": m_ts, "arrival_us": m_arrival,
                                    "alarm_type": "TransactionTenTimesTheAverage", "value": m_v,
                                    "average": baseline, "window_no": k})
            nonneg = [m[2] for m in members if m[2] >= 0]
            if nonneg:
                s["carry"] = sum(nonneg) / len(nonneg)
        s["buf"] = members[-(size - 1):] if size > 1 else []
        # Dormant bursts over the greatest times seen.
        hist = sorted(s["hist"] + [ts])[-cfg.history_size:]
        s["hist"] = hist
        if "DormantCardActivity" in self.rules:
            start = None
            for i in range(1, len(hist)):
                if hist[i] - hist[i - 1] > cfg.dormant_days * 86400 * US:
                    start = i
                    break
            if start is not None:
                count = 1
                for i in range(start + 1, len(hist)):
                    if hist[i] - hist[i - 1] <= cfg.burst_seconds * US:
                        count += 1
                    else:
                        break
                if count >= 2:
                    out.append({**base, "alarm_time_us": hist[start],
                                "alarm_type": "DormantCardActivity", "burst_start_us": hist[start],
                                "transactions_in_burst": count})
        s["prev"] = [seq, ts, v]
        s["last"] = ts if s["last"] is None else max(s["last"], ts)
        s["n"] = rn + 1


class UserMachine:
    """The multi-card rule: a user's latest entries by time, emptied by each alarm."""

    def __init__(self, cfg: RuleConfig, state: dict | None):
        self.cfg = cfg
        self.s = state or {"h": []}

    def step(self, r: dict, out: list) -> None:
        lat, lon = none_if_missing(r["latitude"]), none_if_missing(r["longitude"])
        if lat is None or lon is None:
            return
        t, c = r["ts_us"], r["card_id"]
        if found := arrive(self.s["h"], t, c, lat, lon, self.cfg.multi_card_kmh, self.cfg.history_size):
            c2, la2, lo2, dt, km, speed = found
            out.append({"alarm_type": "MultiCardDistance", "alarm_time_us": t, "card_id": c, "seq": r["seq"],
                        "arrival_us": r["arrival_us"], "user_id": r["user_id"], "card_id_2": c2, "lat1": lat, "lon1": lon, "lat2": la2,
                        "lon2": lo2, "time_diff_seconds": dt, "distance_km": km, "estimated_speed_kmh": speed})


CARD_RULES = {"RapidTransactions", "PinAvoidance", "ImpossibleTravel", "ManyTransactionsNoPin",
              "TransactionTenTimesTheAverage", "DormantCardActivity"}


# What the machines need of a row.
HELD = ["arrival_us", "seq", "ts_us", "value", "card_id", "user_id", "latitude", "longitude", "profile_avg", "profile_last_us"]
STATES = "kind string, key bigint, run int, blob string"
FOLDED_FIELDS = [*OUTPUT_FIELDS, ("kind", "string"), ("key", "bigint"), ("blob", "string")]
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def with_profiles(tx: DataFrame, cards: DataFrame | None) -> DataFrame:
    """Transactions with what the rules need of the card's profile."""
    if cards is None:
        return tx.withColumns({"profile_avg": F.lit(None).cast("double"), "profile_last_us": F.lit(None).cast("bigint")})
    last = F.unix_micros("last_transaction_time")
    return tx.join(cards.select("card_id", F.col("avg_value").alias("profile_avg"), last.alias("profile_last_us")), "card_id", "left")


def keyed_rows(tx: DataFrame, by_user: bool = True) -> DataFrame:
    """Transactions with profiles as the machines take them: once by card and, if asked for, once by user if they have a position."""
    keys = [F.struct(F.lit("card").alias("kind"), F.col("card_id").alias("key"))]
    if by_user:
        positioned = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        keys.append(F.when(positioned, F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key"))))
    return tx.select(
        F.explode(F.array_compact(F.array(*keys))).alias("k"), "seq", F.unix_micros("broker_time").alias("arrival_us"),
        F.unix_micros("ts").alias("ts_us"), "value", "card_id", "user_id", "latitude", "longitude", "profile_avg", "profile_last_us",
    ).select("k.kind", "k.key", "*").drop("k")


def latest_states(states: DataFrame) -> DataFrame:
    """The state that each key's last run left."""
    return states.groupBy("kind", "key").agg(F.max(F.struct("run", "blob")).alias("s")).select("kind", "key", "s.*")


def carry_on(rows: DataFrame, states: DataFrame, cfg: RuleConfig, rules: frozenset[str] | set[str] = frozenset(CARD_RULES)) -> DataFrame:
    """Alarms of the rows, taken in arrival order, and, told by a ``blob``, the states after them.

    Every key's state comes first and its rows follow in order, so a task holds one state at
    a time, however many rows a key has.
    """

    def batch(out: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x.get(n) for x in out], _ARROW[t]) for n, t in FOLDED_FIELDS], [n for n, _ in FOLDED_FIELDS])

    def state(own: tuple, machine: CardMachine | UserMachine) -> dict:
        return {"kind": own[0], "key": own[1], "blob": json.dumps(machine.s)}

    def fold(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, machine = None, None
        for part in parts:
            out: list[dict] = []
            for kind, key, blob, *row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if (kind, key) != own:
                    if machine:
                        out.append(state(own, machine))
                    own, before = (kind, key), json.loads(blob) if blob else None
                    machine = CardMachine(cfg, before, rules) if kind == "card" else UserMachine(cfg, before)
                if not blob:
                    machine.step(dict(zip(HELD, row, strict=True)), out)
            yield batch(out)
        if machine:
            yield batch([state(own, machine)])

    known = states.join(rows.select("kind", "key").distinct(), ["kind", "key"], "left_semi").select("kind", "key", "blob")
    both = rows.unionByName(known, allowMissingColumns=True)
    ordered = both.repartition("kind", "key").sortWithinPartitions("kind", "key", F.col("blob").isNull(), "arrival_us", "seq")
    return ordered.select("kind", "key", "blob", *HELD).mapInArrow(fold, ", ".join(f"{n} {t}" for n, t in FOLDED_FIELDS))
