"""The batch detection job: every alarm rule over the transaction history in one plan.

Plan shape: the transactions are shuffled once by card (joined to the card profile on
the way) and sorted by arrival; one chain of streaming window operators computes every
card rule's inputs; each row's alarms are emitted as an array and exploded, so the
rules share one scan instead of a union re-reading the input per rule.  The
multi-card rule shuffles the positioned rows once by user.  Both parts are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.config import RuleConfig, ScaleConfig
from cardsentry.operators.hotkeys import sequence_features
from cardsentry.operators.multicard import multi_card_distance
from cardsentry.operators.rules import alarm_struct, card_alarm_array

DEFAULT = RuleConfig()


def multi_card_alarms(tx: DataFrame, cfg: RuleConfig = DEFAULT, order=("seq",), scale: ScaleConfig | None = None) -> DataFrame:
    """Multi-card alarms in the wide alarm record."""
    m = multi_card_distance(tx, cfg, order, scale)
    a = alarm_struct(
        "MultiCardDistance",
        alarm_time=F.col("alarm_time"), card_id=F.col("card_id"), seq=F.col("seq"), user_id=F.col("user_id"),
        card_id_2=F.col("card_id_2"), lat1=F.col("lat1"), lon1=F.col("lon1"), lat2=F.col("lat2"), lon2=F.col("lon2"),
        time_diff_seconds=F.col("time_diff_seconds"), distance_km=F.col("distance_km"),
        estimated_speed_kmh=F.col("estimated_speed_kmh"),
    )
    return m.select(a.alias("a")).select("a.*")


def card_alarms(features: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """The nine card-keyed rules' alarms from the shared feature frame."""
    return features.select(F.explode(card_alarm_array(cfg)).alias("a")).select("a.*")


def detect_alarms(
    tx: DataFrame,
    cards: DataFrame | None,
    cfg: RuleConfig = DEFAULT,
    scale: ScaleConfig | None = None,
    order: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Bag union of all ten rules' alarms (duplicates kept) in the wide alarm schema.

    ``tx``: transaction rows, copies allowed.  ``cards``: typed card profiles.
    """
    feats = sequence_features(tx, cards, cfg, scale, order)
    return card_alarms(feats, cfg).unionByName(multi_card_alarms(tx, cfg, order, scale)).select(*schemas.ALARM_COLUMNS)
