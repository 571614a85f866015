"""Per-card arrival-ordered features: the shared frame behind every card rule.

All card rules look at a card's transactions in arrival order: the previous arrival
(rapid repeats, PIN avoidance, lateness), the previous arrival with a position
(travel), tumbling blocks and sliding windows of a fixed number of arrivals (small
amounts, spending baseline), the running spend, and the five greatest times seen so
far (dormant bursts).  They are all computed here in ONE pass of built-in window
functions over ``partitionBy(card_id [, chunk]).orderBy(arrival)``: one shuffle of the
transactions, no Python.

The five greatest times so far use a max/min recursion instead of collecting lists:
with M1 the running maximum, the k-th greatest of a prefix is the running maximum of
least(ts, M(k-1) at the previous row).  Each level is one more streaming window.

Hot cards (more rows than ``ScaleConfig.hot_key_rows``) are cut into chunks of
consecutive arrivals; see ``cardsentry.operators.hotkeys``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig

MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS


def profile_columns(cards: DataFrame | None) -> DataFrame | None:
    """The profile fields the card rules read: baseline average, last activity, opening limit."""
    if cards is None:
        return None
    return cards.select(
        "card_id",
        F.col("avg_value").alias("profile_avg"),
        F.col("last_transaction_time").alias("profile_last_time"),
        F.col("available_limit").alias("profile_limit"),
    )


def with_profile(tx: DataFrame, cards: DataFrame | None) -> DataFrame:
    """Left-join each transaction to its card's profile fields (NULL without a profile)."""
    prof = profile_columns(cards)
    if prof is None:
        return (
            tx.withColumn("profile_avg", F.lit(None).cast("double"))
            .withColumn("profile_last_time", F.lit(None).cast("timestamp"))
            .withColumn("profile_limit", F.lit(None).cast("double"))
        )
    return tx.join(prof, "card_id", "left")


def _wend_struct(is_end: Column, window_no: Column, baseline: Column) -> Column:
    return F.when(is_end, F.struct(window_no.alias("window_no"), baseline.alias("baseline")))


def card_features(
    tx: DataFrame,
    cards: DataFrame | None = None,
    cfg: RuleConfig = RuleConfig(),
    order: tuple[str, ...] = ("seq",),
    partition: tuple[str, ...] = ("card_id",),
    carry: bool = False,
) -> DataFrame:
    """One row per distinct transaction with its card-sequence features.

    ``tx`` holds transaction rows (copies allowed: rows equal in seq are dropped here,
    they are adjacent in arrival order).  ``order`` is the arrival order; the default is
    ascending seq.  With ``carry=True`` the input already holds the columns of a
    chunked hot card (``rn``, ``n``, ``is_halo`` and the ``carry_*`` values) and the
    windows run per chunk.
    """
    if not carry:
        tx = with_profile(tx, cards)
    w = Window.partitionBy(*partition).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    df = tx
    if not carry:
        # Copies of one seq sit next to each other in arrival order; keep the first.
        df = df.withColumn("_dup", F.lag("seq").over(w) == F.col("seq")).filter(
            F.col("_dup").isNull() | ~F.col("_dup")
        ).drop("_dup")
        df = df.withColumn("rn", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(whole))
        real = F.lit(True)
        carry_sum = F.lit(0.0)
        carry_mean = F.lit(None).cast("double")
    else:
        real = ~F.col("is_halo")
        carry_sum = F.col("carry_sum")
        carry_mean = F.col("carry_mean")

    size, slide, block = cfg.window_size, cfg.window_slide, cfg.block_size
    positioned = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    df = (
        df.withColumn("prev_seq", F.lag("seq").over(w))
        .withColumn("prev_ts", F.lag("ts").over(w))
        .withColumn("prev_value", F.lag("value").over(w))
        .withColumn(
            "prev_pos",
            F.coalesce(
                F.last(F.when(positioned, F.struct("seq", "ts", "latitude", "longitude")), ignorenulls=True).over(before),
                F.col("carry_pos") if carry else F.lit(None),
            ),
        )
        .withColumn(
            "running_spend",
            carry_sum + F.coalesce(F.sum(F.when(real, F.col("value"))).over(running), F.lit(0.0)),
        )
        # Tumbling blocks: the block's last arrival sees the whole block in its frame.
        .withColumn("block_end", (F.col("rn") % block) == block - 1)
        .withColumn(
            "block_small",
            F.sum(F.when(F.col("value") < F.lit(cfg.block_amount), 1).otherwise(0)).over(
                w.rowsBetween(-(block - 1), 0)
            ),
        )
        # Sliding windows: window k ends at arrival slide*k + size - 1.
        .withColumn("wend", (F.col("rn") >= size - 1) & (((F.col("rn") - (size - 1)) % slide) == 0))
        .withColumn("window_no", F.when(F.col("wend"), F.floor((F.col("rn") - (size - 1)) / slide)).cast("bigint"))
        .withColumn("window_first_seq", F.lag("seq", size - 1).over(w))
        .withColumn(
            "window_mean",
            F.when(F.col("wend"), F.avg(F.when(F.col("value") >= 0, F.col("value"))).over(w.rowsBetween(-(size - 1), 0))),
        )
    )
    if carry:
        # A halo row's own window was already counted in the carried value.
        df = df.withColumn("window_mean", F.when(F.col("mean_visible"), F.col("window_mean")))
    df = df.withColumn("recent_mean", F.coalesce(F.last("window_mean", ignorenulls=True).over(before), carry_mean))
    df = df.withColumn(
        "baseline",
        F.when(
            F.col("wend"),
            F.coalesce(
                F.last("window_mean", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -slide)),
                carry_mean,
                F.col("profile_avg"),
            ),
        ),
    )
    # Each arrival belongs to the windows ending in [rn, rn + size - 1], one per slide.
    ends = []
    j = 0
    while j * slide <= size - 1:
        lo, hi = j * slide, min((j + 1) * slide - 1, size - 1)
        ends.append(
            F.first(_wend_struct(F.col("wend"), F.col("window_no"), F.col("baseline")), ignorenulls=True).over(
                w.rowsBetween(lo, hi)
            )
        )
        j += 1
    df = df.withColumn("member_of", F.array(*ends))

    # Dormant bursts: the history_size greatest times among the profile time and rows so far.
    seed = F.col("carry_top1") if carry else F.col("profile_last_time")
    levels = [F.greatest(seed, F.max(F.when(real, F.col("ts"))).over(running))]
    df = df.withColumn("_m1", levels[0])
    for k in range(2, cfg.history_size + 1):
        prev_level = F.lag(f"_m{k - 1}").over(w)
        if k == 2 and not carry:
            prev_level = F.coalesce(prev_level, F.col("profile_last_time"))
        elif carry:
            prev_level = F.coalesce(prev_level, F.col(f"carry_top{k - 1}"))
        cand = F.when(real & prev_level.isNotNull(), F.least(F.col("ts"), prev_level))
        top = F.max(cand).over(running)
        if carry:
            top = F.greatest(F.col(f"carry_top{k}"), top)
        df = df.withColumn(f"_m{k}", top)
    df = df.withColumn("history", F.array(*[F.col(f"_m{k}") for k in range(cfg.history_size, 0, -1)]))
    return df.drop(*[f"_m{k}" for k in range(1, cfg.history_size + 1)])


def burst_columns(history: Column, cfg: RuleConfig) -> tuple[Column, Column]:
    """(burst_start, transactions_in_burst) of an ascending history with a NULL prefix.

    The burst starts after the first gap longer than ``dormant_days`` and runs while
    gaps stay within ``burst_seconds``.  Both NULL when there is no long gap.
    """
    h = [history[i] for i in range(cfg.history_size)]
    micros = [F.unix_micros(x) for x in h]
    gaps = [None] + [micros[i] - micros[i - 1] for i in range(1, len(h))]
    long_gap = F.lit(int(cfg.dormant_days * DAY_MICROS))
    short = F.lit(int(cfg.burst_seconds * MICROS))
    start = None
    count = None
    for i in range(1, len(h)):
        c = F.lit(1)
        run = F.lit(True)
        for j in range(i + 1, len(h)):
            run = run & F.coalesce(gaps[j] <= short, F.lit(False))
            c = c + F.when(run, 1).otherwise(0)
        cond = gaps[i] > long_gap
        start = F.when(cond, h[i]) if start is None else start.when(cond, h[i])
        count = F.when(cond, c) if count is None else count.when(cond, c)
    return start, count.cast("bigint")
