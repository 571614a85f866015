"""Sharding: put groups of equal texts into shards of near-equal bytes.

Best-fit decreasing: groups enter by size, each into the shard with the least room that
still holds it.  Groups too small to matter are bundled by hash first, so the packer's
input is bounded by the number of shards, not by the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.ranking import number_within
from cardsentry.plans.workspace import stored

# Groups and bundles are told apart at this fraction of a shard.
GRAIN = 1000
ROW_OVERHEAD = 8


class RoomTree:
    """Shards by free room: a two-level B-tree whose leaves split when they fill."""

    def __init__(self, leaf_size: int = 64):
        self.leaf_size, self.leaves, self.tops = leaf_size, [], []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        at = min(bisect_left(self.tops, entry), len(self.leaves) - 1)
        if at < 0:
            self.leaves, self.tops = [[entry]], [entry]
            return
        leaf = self.leaves[at]
        insort(leaf, entry)
        self.tops[at] = leaf[-1]
        if len(leaf) > self.leaf_size:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.tops[at : at + 1] = [leaf[half - 1], leaf[-1]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``, if any."""
        at = bisect_left(self.tops, (size, -1))
        return self._pop(at, bisect_left(self.leaves[at], (size, -1))) if at < len(self.leaves) else None

    def take_roomiest(self) -> tuple[int, int]:
        return self._pop(len(self.leaves) - 1, -1)

    def _pop(self, at: int, i: int) -> tuple[int, int]:
        entry = self.leaves[at].pop(i)
        if self.leaves[at]:
            self.tops[at] = self.leaves[at][-1]
        else:
            del self.leaves[at], self.tops[at]
        return entry


def best_fit_decreasing(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each unit; every shard may take an equal share of the total.

    A unit that fits nowhere any more goes to the shard with the most room.
    """
    tree, placed = RoomTree(), {}
    capacity = -(-sum(sizes.values()) // shards)
    for shard in range(shards):
        tree.add(capacity, shard)
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        room, shard = tree.take_tightest(size) or tree.take_roomiest()
        placed[unit] = shard
        tree.add(room - size, shard)
    return placed


def _group() -> list[Column]:
    return [F.col("text_hash"), F.col("text_crc32"), F.col("size")]


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document row: doc_id, size, text_crc32, shard and slot (gapless from 0).

    A size is the text's UTF-8 bytes plus 8; a null text has no bytes.  Equal texts share a
    shard, unless together they exceed an equal share of all bytes: then they are cut by
    doc_id into the fewest parts that fit.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, -(-total // shards))
    groups = rows.groupBy(*_group()).agg(F.sum("size").alias("bytes")).where(F.col("bytes") * GRAIN >= share)
    # At most shards * GRAIN groups are that large.
    large = groups.select(*_group(), F.xxhash64(*_group()).alias("_key"), F.ceil(F.col("bytes") / share).alias("_parts"))
    bundle = -F.pmod(F.col("text_hash"), F.lit(shards * GRAIN)) - 1
    # The parts of a cut group are a little uneven, so they are cut finer than a share.
    part = F.when(F.col("_parts") > 1, F.pmod(F.xxhash64("doc_id"), F.col("_parts") * 8)).otherwise(0)
    unit = F.when(F.col("_key").isNull(), bundle).otherwise(F.abs(F.xxhash64("_key", part) % (1 << 62)))
    units = stored(
        rows.join(F.broadcast(large), ["text_hash", "text_crc32", "size"], "left").select(
            "doc_id", "size", "text_crc32", unit.alias("unit")
        ),
        "shard-units",
    )
    sizes = {r["unit"]: r["bytes"] for r in units.groupBy("unit").agg(F.sum("size").alias("bytes")).toLocalIterator()}
    placed = best_fit_decreasing(sizes, shards)
    plan = docs.sparkSession.createDataFrame(list(placed.items()), "unit long, shard int")
    sharded = stored(units.join(F.broadcast(plan), "unit").drop("unit"), "shard-placed")
    return number_within(sharded, "shard", ["doc_id", "text_crc32"]).withColumnRenamed("rank", "slot")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder per shard, in the order of their slots."""
    placed = docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
