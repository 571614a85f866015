"""Splitting hot cards so that no single task holds one card's whole history.

A card with more rows than ``ScaleConfig.hot_key_rows`` would put all of them in one
window partition.  Such cards are found from a sample (a bounded list) and their rows
take a second route; every other card runs the plain per-card windows.

Hot route, exact by construction:

1. De-duplicate the hot rows by seq (partial aggregation first, so even a huge group
   of copies shrinks before it moves).
2. Range-partition them on (card, arrival order), so one card spreads over many
   ordered segments, and store the rows with their segment and their place in it.
   The segment boundaries are sampled, so they must be drawn once only: everything
   later reads the stored rows.  A small per-segment count table turns the places into
   the card-wide arrival position ``rn``.
3. Cut each card into chunks of ``chunk_rows`` positions.  A chunk also receives the
   last rows of the chunk before it as read-only "halo" rows, enough for every bounded
   look-back (previous row, 10-row blocks, 20-row windows).  Running quantities that
   reach further back (spend, last position, last window mean, five greatest times)
   arrive as carried values from a per-chunk summary, prefix-combined over chunks.
4. Run the same window chain per (card, chunk) as for normal cards, drop the halos.

Summaries have one row per card and segment or chunk.  They join without a hint:
Spark broadcasts them while they are small and else shuffles by card and chunk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig, ScaleConfig
from cardsentry.operators.sequence import card_features, with_profile
from cardsentry.plans.workspace import stored


def find_hot_keys(df: DataFrame, key: str, scale: ScaleConfig) -> tuple[list[int], int]:
    """Keys expected to hold more than ``hot_key_rows`` rows, and their estimated row total.

    A Bernoulli sample sees about 100 rows of a key at the threshold; keys seen at
    least 50 times are hot.  That bounds the list by two keys per ``hot_key_rows`` rows.
    """
    fraction = scale.sample_fraction or min(1.0, 100.0 / max(scale.hot_key_rows, 1))
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, scale.sample_seed)
    rows = sampled.groupBy(key).count().filter(F.col("count") >= 50).collect()
    return [r[key] for r in rows], int(sum(r["count"] for r in rows) / fraction)


def sequence_features(
    tx: DataFrame,
    cards: DataFrame | None,
    cfg: RuleConfig = RuleConfig(),
    scale: ScaleConfig | None = None,
    order: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """``card_features`` for all cards; hot cards go through the chunked route."""
    scale = scale or ScaleConfig.from_session(tx.sparkSession)
    hot, estimate = find_hot_keys(tx, "card_id", scale)
    if not hot:
        return card_features(tx, cards, cfg, order)
    hot_ids = tx.sparkSession.createDataFrame([(k,) for k in hot], "card_id bigint")
    normal = card_features(tx.join(hot_ids, "card_id", "left_anti"), cards, cfg, order)
    chunked = hot_card_features(tx.join(hot_ids, "card_id", "left_semi"), cards, cfg, order, scale, estimate)
    return normal.unionByName(chunked.select(*normal.columns))


def _positions(hot: DataFrame, order: tuple[str, ...], segments: int) -> DataFrame:
    """Exact arrival position ``rn`` and card row count ``n`` for de-duplicated hot rows."""
    ranged = stored(
        hot.repartitionByRange(segments, "card_id", *order)
        .sortWithinPartitions("card_id", *order)
        .withColumn("_seg", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_seg").cast("bigint"), 33)),
        "busy-cards",
    )
    seg = ranged.groupBy("card_id", "_seg").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy("card_id").orderBy("_seg")
    seg = seg.select(
        "card_id", "_seg", "_first",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    return (
        ranged.join(seg, ["card_id", "_seg"])
        .withColumn("rn", F.col("_offset") + F.col("_local") - F.col("_first"))
        .drop("_seg", "_local", "_first", "_offset")
    )


def hot_card_features(
    hot: DataFrame,
    cards: DataFrame | None,
    cfg: RuleConfig,
    order: tuple[str, ...],
    scale: ScaleConfig,
    estimate: int,
) -> DataFrame:
    """``card_features`` of hot cards, computed per chunk with halos and carried values."""
    size, slide = cfg.window_size, cfg.window_slide
    halo = max(size - 1 + slide, cfg.block_size - 1, 1)
    step = math.lcm(cfg.block_size, slide)
    chunk = max(step, (max(scale.chunk_rows, halo + 1) // step) * step)
    segments = max(1, math.ceil(estimate / chunk))

    dedup = hot.dropDuplicates(["seq"])
    placed = with_profile(_positions(dedup, order, segments), cards).withColumn(
        "chunk", F.floor(F.col("rn") / chunk).cast("bigint")
    )
    # Each row is real in its own chunk.  The last `halo` rows of a chunk are also
    # halo rows of the next one (look-back), and its first window_size - 1 rows are
    # halo rows of the previous one (the windows a row belongs to end up to that far
    # ahead).
    def copy(delta: int, is_halo: bool) -> Column:
        return F.struct(F.lit(delta).alias("delta"), F.lit(is_halo).alias("is_halo"))

    pos = F.col("rn") % chunk
    copies = F.array_compact(
        F.array(
            copy(0, False),
            F.when(pos >= chunk - halo, copy(1, True)),
            F.when((pos < size - 1) & (F.col("chunk") > 0), copy(-1, True)),
        )
    )
    rows = (
        placed.withColumn("_copy", F.explode(copies))
        .withColumn("is_halo", F.col("_copy.is_halo"))
        .withColumn("chunk", F.col("chunk") + F.col("_copy.delta"))
        .drop("_copy")
        .repartition("card_id", "chunk")
    )
    part = ("card_id", "chunk")
    none = {
        "carry_sum": F.lit(0.0), "carry_mean": F.lit(None).cast("double"),
        "carry_pos": F.lit(None).cast("struct<seq:bigint,ts:timestamp,latitude:double,longitude:double>"),
        "mean_visible": F.lit(True),
    }
    for i in range(1, cfg.history_size + 1):
        none[f"carry_top{i}"] = F.lit(None).cast("timestamp")
    local = card_features(rows.select("*", *[v.alias(k) for k, v in none.items()]), None, cfg, order, part, carry=True)
    local = local.filter(~F.col("is_halo"))

    positioned = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    chunk_end = (F.col("chunk") + 1) * chunk - 1
    summary = local.groupBy("card_id", "chunk").agg(
        F.sum("value").alias("s_sum"),
        F.max_by(F.when(positioned, F.struct("seq", "ts", "latitude", "longitude")), F.when(positioned, F.col("rn"))).alias("s_pos"),
        F.max_by(F.col("history"), F.col("rn")).alias("s_top"),
        F.max_by(F.col("window_mean"), F.when(F.col("window_mean").isNotNull(), F.col("rn"))).alias("s_mean"),
        F.max_by(
            F.col("window_mean"),
            F.when(F.col("window_mean").isNotNull() & (F.col("rn") <= chunk_end - slide), F.col("rn")),
        ).alias("s_mean_head"),
    )
    w = Window.partitionBy("card_id").orderBy("chunk")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        "card_id", "chunk",
        F.coalesce(F.sum("s_sum").over(earlier), F.lit(0.0)).alias("carry_sum"),
        F.last("s_pos", ignorenulls=True).over(earlier).alias("carry_pos"),
        F.coalesce(
            F.lag("s_mean_head").over(w),
            F.last("s_mean", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -2)),
        ).alias("carry_mean"),
        F.flatten(F.collect_list("s_top").over(earlier)).alias("_tops"),
    )
    # The seed (profile last activity) joins the earlier chunks' greatest times.
    seeds = placed.select("card_id", "profile_last_time").dropDuplicates(["card_id"])
    carries = carries.join(seeds, "card_id", "left")
    pool = F.filter(F.concat(F.col("_tops"), F.array(F.col("profile_last_time"))), lambda x: x.isNotNull())
    top = F.slice(F.sort_array(pool, asc=False), 1, cfg.history_size)
    carries = carries.select(
        "card_id", "chunk", "carry_sum", "carry_pos", "carry_mean",
        *[F.try_element_at(top, F.lit(i)).alias(f"carry_top{i}") for i in range(1, cfg.history_size + 1)],
    )
    chunk_start = F.col("chunk") * chunk
    visible = ~F.col("is_halo") | (F.col("rn") >= chunk_start - slide)
    final_rows = rows.join(carries, ["card_id", "chunk"], "left").withColumn("mean_visible", visible)
    final_rows = final_rows.withColumn("carry_sum", F.coalesce("carry_sum", F.lit(0.0)))
    out = card_features(final_rows, None, cfg, order, part, carry=True).filter(~F.col("is_halo"))
    return out.drop("chunk", "is_halo", "mean_visible", "carry_sum", "carry_mean", "carry_pos",
                    *[f"carry_top{i}" for i in range(1, cfg.history_size + 1)])
