"""Thresholds of the alarm rules and knobs for large inputs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the ten alarm rules; the defaults are the detector's own values."""

    # Amount rules.
    very_high_value: float = 10000.0
    limit_epsilon: float = 0.001
    # Sequence rules on one card, gaps in seconds.
    rapid_seconds: float = 10.0
    pin_amount: float = 100.0
    pin_seconds: float = 300.0
    travel_kmh: float = 900.0
    # Tumbling count blocks of small amounts.
    block_size: int = 10
    block_min_count: int = 5
    block_amount: float = 100.0
    # Sliding count windows for the spending baseline.
    window_size: int = 20
    window_slide: int = 10
    average_factor: float = 10.0
    # Dormant-card bursts.
    dormant_days: float = 30.0
    burst_seconds: float = 3600.0
    history_size: int = 5
    # Two cards of one user far apart.
    multi_card_kmh: float = 900.0


@dataclass(frozen=True)
class ScaleConfig:
    """How per-key sequence work is split when one key holds very many rows.

    ``hot_key_rows`` is the number of rows above which a card (or user) counts as hot;
    hot keys are cut into chunks of ``chunk_rows`` consecutive arrivals that are
    processed in parallel, with exact carry-over between chunks.  ``sample_fraction``
    is the share of rows sampled to find hot keys and hot groups of copies; None
    derives it from ``hot_key_rows``.
    """

    hot_key_rows: int = 5_000_000
    chunk_rows: int = 2_000_000
    sample_fraction: float | None = None
    sample_seed: int = 17

    @staticmethod
    def from_session(spark) -> "ScaleConfig":
        """Read overrides from ``cardsentry.hotKeyRows`` / ``cardsentry.chunkRows``."""
        conf = spark.conf
        hot = int(conf.get("cardsentry.hotKeyRows", str(ScaleConfig.hot_key_rows)))
        chunk = int(conf.get("cardsentry.chunkRows", str(min(ScaleConfig.chunk_rows, hot))))
        return ScaleConfig(hot_key_rows=hot, chunk_rows=chunk)
