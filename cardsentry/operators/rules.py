"""The alarm rules.  Each takes transactions (and card profiles where needed).

Amount rules are filters pushed to the scan, de-duplicated after the filter so only
alarming rows move.  Card-sequence rules select from ``card_features`` (one shuffle
by card).  The multi-card rule folds each user's history (``multicard``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.config import RuleConfig
from cardsentry.functions.geo import haversine_km
from cardsentry.functions.time import seconds_between
from cardsentry.operators.sequence import burst_columns, card_features

DEFAULT = RuleConfig()


# ---------------------------------------------------------------- amount rules
def negative_condition(cfg: RuleConfig = DEFAULT) -> Column:
    return F.col("value") < 0


def very_high_condition(cfg: RuleConfig = DEFAULT) -> Column:
    return F.col("value") >= F.lit(cfg.very_high_value)


def limit_condition(cfg: RuleConfig = DEFAULT) -> Column:
    return F.col("available_limit") <= F.lit(cfg.limit_epsilon)


def negative_transactions(tx: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Alarm for every transaction with a negative amount (-0.01 fires, 0 does not)."""
    return (
        tx.filter(negative_condition(cfg))
        .dropDuplicates(["seq"])
        .select("seq", "card_id", F.col("ts").alias("alarm_time"), "value")
    )


def very_high_value(tx: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Alarm for every transaction at or above ``cfg.very_high_value``."""
    return (
        tx.filter(very_high_condition(cfg))
        .dropDuplicates(["seq"])
        .select("seq", "card_id", F.col("ts").alias("alarm_time"), "value")
    )


def limit_exceeded(tx: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Alarm when the reported available limit is at most ``cfg.limit_epsilon`` (trusted as is)."""
    return (
        tx.filter(limit_condition(cfg))
        .dropDuplicates(["seq"])
        .select(
            "seq", "card_id", F.col("ts").alias("alarm_time"), "value", F.col("available_limit").alias("card_limit")
        )
    )


# ---------------------------------------------------------------- sequence conditions on card_features
def rapid_condition(cfg: RuleConfig = DEFAULT) -> Column:
    return F.col("prev_ts").isNotNull() & (seconds_between(F.col("ts"), F.col("prev_ts")) < F.lit(cfg.rapid_seconds))


def pin_condition(cfg: RuleConfig = DEFAULT) -> Column:
    return (
        F.col("prev_ts").isNotNull()
        & (F.col("value") < F.lit(cfg.pin_amount))
        & (F.col("prev_value") < F.lit(cfg.pin_amount))
        & (seconds_between(F.col("ts"), F.col("prev_ts")) < F.lit(cfg.pin_seconds))
    )


def leg_columns() -> dict[str, Column]:
    """Distance, signed duration and speed from the previous positioned arrival."""
    dt = seconds_between(F.col("ts"), F.col("prev_pos.ts"))
    km = haversine_km(F.col("prev_pos.latitude"), F.col("prev_pos.longitude"), F.col("latitude"), F.col("longitude"))
    speed = F.when(dt > 0, km / (dt / F.lit(3600.0)))
    return {"time_diff_sec": dt, "distance_km": km, "estimated_speed_kmh": speed}


def has_leg() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("prev_pos").isNotNull()


def travel_condition(cfg: RuleConfig = DEFAULT) -> Column:
    legs = leg_columns()
    return has_leg() & (legs["time_diff_sec"] > 0) & (legs["estimated_speed_kmh"] >= F.lit(cfg.travel_kmh))


def block_condition(cfg: RuleConfig = DEFAULT) -> Column:
    return F.col("block_end") & (F.col("block_small") >= F.lit(cfg.block_min_count))


def dormant_columns(cfg: RuleConfig = DEFAULT) -> tuple[Column, Column]:
    return burst_columns(F.col("history"), cfg)


def location(lat: str, lon: str) -> Column:
    return F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))


# ---------------------------------------------------------------- sequence rules
def rapid_transactions(tx: DataFrame, cfg: RuleConfig = DEFAULT, features: DataFrame | None = None) -> DataFrame:
    """Alarm when a card's arrival comes less than ``rapid_seconds`` after its previous one.

    The gap keeps its sign: equal times and late rows (negative gaps) fire.
    """
    f = features if features is not None else card_features(tx, None, cfg)
    return f.filter(rapid_condition(cfg)).select(
        "seq",
        "card_id",
        F.col("ts").alias("alarm_time"),
        F.col("prev_ts").alias("previous_transaction_time"),
        F.col("ts").alias("current_transaction_time"),
    )


def pin_avoidance(tx: DataFrame, cfg: RuleConfig = DEFAULT, features: DataFrame | None = None) -> DataFrame:
    """Alarm for two consecutive arrivals both below ``pin_amount`` less than ``pin_seconds`` apart."""
    f = features if features is not None else card_features(tx, None, cfg)
    return f.filter(pin_condition(cfg)).select(
        "seq",
        "card_id",
        F.col("ts").alias("alarm_time"),
        F.col("prev_ts").alias("previous_transaction_time"),
        F.col("ts").alias("current_transaction_time"),
        F.col("prev_value").alias("previous_value"),
        F.col("value").alias("current_value"),
    )


def travel_legs(tx: DataFrame, cfg: RuleConfig = DEFAULT, features: DataFrame | None = None) -> DataFrame:
    """Distance, duration and implied speed between each card's consecutive positioned arrivals."""
    f = features if features is not None else card_features(tx, None, cfg)
    legs = leg_columns()
    return f.filter(has_leg()).select(
        "seq",
        "card_id",
        F.col("prev_pos.seq").alias("previous_seq"),
        legs["time_diff_sec"].alias("time_diff_sec"),
        legs["distance_km"].alias("distance_km"),
        legs["estimated_speed_kmh"].alias("estimated_speed_kmh"),
    )


def impossible_travel(tx: DataFrame, cfg: RuleConfig = DEFAULT, features: DataFrame | None = None) -> DataFrame:
    """Alarm when a card's consecutive positioned arrivals imply at least ``travel_kmh``.

    The test uses unrounded values; distance and speed are rounded to 2 places on output.
    """
    f = features if features is not None else card_features(tx, None, cfg)
    legs = leg_columns()
    return f.filter(travel_condition(cfg)).select(
        "seq",
        "card_id",
        F.col("ts").alias("alarm_time"),
        location("latitude", "longitude").alias("current_location"),
        location("prev_pos.latitude", "prev_pos.longitude").alias("previous_location"),
        F.round(legs["distance_km"], 2).alias("distance_km"),
        legs["time_diff_sec"].alias("time_diff_sec"),
        F.round(legs["estimated_speed_kmh"], 2).alias("estimated_speed_kmh"),
    )


def many_transactions_no_pin(tx: DataFrame, cfg: RuleConfig = DEFAULT, features: DataFrame | None = None) -> DataFrame:
    """Alarm for each full block of ``block_size`` arrivals with at least ``block_min_count`` small amounts."""
    f = features if features is not None else card_features(tx, None, cfg)
    return f.filter(block_condition(cfg)).select(
        "card_id",
        F.floor(F.col("rn") / cfg.block_size).cast("bigint").alias("block_no"),
        "seq",
        F.col("ts").alias("alarm_time"),
        F.col("block_small").cast("bigint").alias("count"),
    )


def spending_baselines(tx: DataFrame, cards: DataFrame | None, cfg: RuleConfig = DEFAULT, features=None) -> DataFrame:
    """Mean non-negative amount of each full sliding window and the baseline it is tested against.

    The baseline is the latest earlier window mean that is not NULL, else the card
    profile's average.
    """
    f = features if features is not None else card_features(tx, cards, cfg)
    return f.filter("wend").select(
        "card_id", "window_no", F.col("window_first_seq").alias("first_seq"), F.col("seq").alias("last_seq"),
        "window_mean", "baseline",
    )


def ten_times_condition(member: Column, cfg: RuleConfig = DEFAULT) -> Column:
    return member.isNotNull() & member["baseline"].isNotNull() & (
        F.col("value") >= F.lit(cfg.average_factor) * member["baseline"]
    )


def ten_times_average(tx: DataFrame, cards: DataFrame | None, cfg: RuleConfig = DEFAULT, features=None) -> DataFrame:
    """Alarm for each (transaction, window) with value at least ``average_factor`` times the baseline.

    Windows overlap, so one transaction can fire twice with different averages.
    """
    f = features if features is not None else card_features(tx, cards, cfg)
    fired = f.select(
        "seq", "card_id", "ts", "value",
        F.explode(F.filter(F.col("member_of"), lambda m: ten_times_condition(m, cfg))).alias("m"),
    )
    return fired.select(
        "seq", "card_id", F.col("m.window_no").alias("window_no"), F.col("ts").alias("alarm_time"), "value",
        F.col("m.baseline").alias("average"),
    )


def dormant_card_activity(tx: DataFrame, cards: DataFrame | None, cfg: RuleConfig = DEFAULT, features=None) -> DataFrame:
    """Alarm for a burst of at least two arrivals within ``burst_seconds`` after ``dormant_days`` idle."""
    f = features if features is not None else card_features(tx, cards, cfg)
    start, count = dormant_columns(cfg)
    return (
        f.select("seq", "card_id", start.alias("burst_start"), count.alias("transactions_in_burst"))
        .filter(F.col("transactions_in_burst") >= 2)
        .select("seq", "card_id", F.col("burst_start").alias("alarm_time"), "burst_start", "transactions_in_burst")
    )


def out_of_order_rows(tx: DataFrame, cfg: RuleConfig = DEFAULT, features: DataFrame | None = None) -> DataFrame:
    """Late transactions: event time strictly earlier than the card's previous arrival's."""
    f = features if features is not None else card_features(tx, None, cfg)
    return f.filter(F.col("ts") < F.col("prev_ts")).select(
        "seq", "card_id", "ts", F.col("prev_seq").alias("previous_seq"), F.col("prev_ts").alias("previous_ts"),
        seconds_between(F.col("prev_ts"), F.col("ts")).alias("lag_seconds"),
    )


def running_available_limit(tx: DataFrame, cards: DataFrame | None, cfg: RuleConfig = DEFAULT, features=None) -> DataFrame:
    """Opening limit of the card profile minus the card's cumulative spend, next to the reported limit."""
    f = features if features is not None else card_features(tx, cards, cfg)
    return f.select(
        "seq", "card_id", "ts", "value", F.col("available_limit").alias("reported_available_limit"),
        (F.col("profile_limit") - F.col("running_spend")).alias("running_available_limit"),
    )


# ---------------------------------------------------------------- the wide alarm record
def alarm_struct(alarm_type: str, **fields: Column) -> Column:
    """A wide alarm struct: the given fields, NULL (typed) for every other field."""
    cols = []
    for name, dtype in schemas.ALARM_FIELDS:
        if name == "alarm_type":
            cols.append(F.lit(alarm_type).alias(name))
        elif name in fields:
            cols.append(fields[name].cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return F.struct(*cols)


def card_alarm_array(cfg: RuleConfig = DEFAULT) -> Column:
    """All card-keyed alarms of one feature row as an array of wide alarm structs."""
    ts, seq, card = F.col("ts"), F.col("seq"), F.col("card_id")
    common = {"alarm_time": ts, "card_id": card, "seq": seq}
    legs = leg_columns()
    start, count = dormant_columns(cfg)
    singles = [
        F.when(negative_condition(cfg), alarm_struct("NegativeTransaction", **common, value=F.col("value"))),
        F.when(very_high_condition(cfg), alarm_struct("VeryHighValue", **common, value=F.col("value"))),
        F.when(
            limit_condition(cfg),
            alarm_struct("LimitExceeded", **common, value=F.col("value"), card_limit=F.col("available_limit")),
        ),
        F.when(
            rapid_condition(cfg),
            alarm_struct("RapidTransactions", **common, previous_transaction_time=F.col("prev_ts"), current_transaction_time=ts),
        ),
        F.when(
            pin_condition(cfg),
            alarm_struct(
                "PinAvoidance", **common, previous_transaction_time=F.col("prev_ts"), current_transaction_time=ts,
                previous_value=F.col("prev_value"), current_value=F.col("value"),
            ),
        ),
        F.when(
            travel_condition(cfg),
            alarm_struct(
                "ImpossibleTravel", **common,
                current_location=location("latitude", "longitude"),
                previous_location=location("prev_pos.latitude", "prev_pos.longitude"),
                distance_km=F.round(legs["distance_km"], 2), time_diff_sec=legs["time_diff_sec"],
                estimated_speed_kmh=F.round(legs["estimated_speed_kmh"], 2),
            ),
        ),
        F.when(
            block_condition(cfg),
            alarm_struct("ManyTransactionsNoPin", **common, count=F.col("block_small")),
        ),
        F.when(
            count >= 2,
            alarm_struct("DormantCardActivity", alarm_time=start, card_id=card, seq=seq, burst_start=start,
                         transactions_in_burst=count),
        ),
    ]
    tens = F.transform(
        F.filter(F.col("member_of"), lambda m: ten_times_condition(m, cfg)),
        lambda m: alarm_struct(
            "TransactionTenTimesTheAverage", **common, value=F.col("value"), average=m["baseline"],
            window_no=m["window_no"],
        ),
    )
    return F.concat(F.array_compact(F.array(*singles)), tens)
