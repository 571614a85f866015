"""A trie over the openings that conversations share, with figures for every node.

Two conversations share a node where their first turns are the same, so the trie shows which
prefixes are worth keeping in a cache and how many words that saves.

Every opening gets a 128-bit digest, and equal digests are counted before anything else.
The trie is then cut into shards: whole subtrees of bounded size.  Within a shard a minimal
perfect hash gives each digest a slot, which also keeps the digest, so that a look-up
is verified.  Counts are scattered into flat arrays by slot and added up from the deepest
nodes towards the top along an array of parent slots.  The few nodes above all shards are
added up last, in the same way.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.llm.turns import placed_turns
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

WORD = r"[^\x20\x09-\x0D]+"
# Turns, counted over all conversations, in the subtrees that one shard holds.
SHARD_TURNS = 20_000
# Turns whose digests are combined together.
RUN_TURNS = 1000
MOST_LEVELS = 200
FIGURES = ["n_children", "n_leaves", "saved_tokens"]


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node; ``ends``: the node (a, b) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class NodeTable:
    """Slots 0 to n - 1 for n distinct digests (a, b).

    Digests that meet no other one at a level get their slot there; the rest try again at the
    next level, under another hash.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, placed = np.arange(len(a)), 0
        while len(left):
            if len(self.levels) == MOST_LEVELS:
                raise ValueError("digests must be distinct")
            size = 2 * len(left)
            at = self._hash(a[left], b[left], len(self.levels)) % np.uint64(size)
            alone = np.bincount(at.astype("int64"), minlength=size)[at] == 1
            taken = np.zeros(size, bool)
            taken[at[alone]] = True
            self.levels.append((taken, taken.cumsum() - 1 + placed))
            placed += int(alone.sum())
            left = left[~alone]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        slots = self._slots(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _hash(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        x = a.view("uint64") + b.view("uint64") * np.uint64(2 * level + 1)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(a), -1), np.arange(len(a))
        for level, (taken, slot) in enumerate(self.levels):
            at = self._hash(a[left], b[left], level) % np.uint64(len(taken))
            found = taken[at]
            slots[left[found]] = slot[at[found]]
            left = left[~found]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 if the table does not hold it."""
        slots = self._slots(a, b)
        if len(self.a):
            slots[(self.a[slots] != a) | (self.b[slots] != b)] = -1
        return slots


def add_up(nodes: pa.Table) -> pa.Table:
    """Nodes of whole subtrees with their figures; what is known from shards below comes in as figures."""
    nodes = nodes.combine_chunks()
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    table = NodeTable(column["a"], column["b"])
    slot, above = table.find(column["a"], column["b"]), table.find(column["parent_a"], column["parent_b"])
    n = len(slot)

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.empty(n, "int64")
        out[slot] = values
        return out

    parent, depth, conv_id = scattered(above), scattered(column["depth"]), scattered(column["conv_id"])
    parent[depth == 0] = -1
    inside = parent >= 0
    children = scattered(column["n_children"]) + np.bincount(parent[inside], minlength=n)
    leaves = scattered(column["n_leaves"]) + (children == 0)
    saved = scattered(column["saved_tokens"]) + scattered((column["n_convs"] - 1) * column["words"])
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        below = level[inside[level]]
        np.add.at(leaves, parent[below], leaves[below])
        np.add.at(saved, parent[below], saved[below])
    kept = ["a", "b", "parent_a", "parent_b", "depth", "conv_id", "n_convs"]
    above = parent[slot]
    parent_conv = pa.array(conv_id[above], mask=above < 0) if n else pa.array([], "int64")
    figures = {"n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot]}
    return pa.table({**{c: column[c] for c in kept}, "parent_conv_id": parent_conv, **figures})


SUMMED = (
    "a long, b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long, parent_conv_id long, "
    "n_children long, n_leaves long, saved_tokens long"
)


def opening_digests(turns: DataFrame) -> DataFrame:
    """Per conversation and depth: the digest (a, b) of the opening, that of the one before, and the last text's words.

    A turn's hash covers its place, so combining hashes by XOR keeps the order.  Long
    conversations are combined in runs, each starting from what lies before it.
    """
    said = ["place", "role", "text"]
    hashes = stored(
        placed_turns(turns).select(
            "conv_id", (F.col("place") + 1).alias("depth"), F.floor(F.col("place") / RUN_TURNS).alias("run"),
            F.xxhash64(*said).alias("x"), F.xxhash64(F.lit("second"), *said).alias("y"),
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        ),
        "turn-hashes",
    )
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = hashes.groupBy("conv_id", "run").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.max("depth").alias("end"))
    runs = runs.select(
        "conv_id", "run", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "xy"],
        F.max("end").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth")
    a, b = (F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")).alias(n) for c, n in (("x", "a"), ("y", "b")))
    rows = hashes.join(runs, ["conv_id", "run"]).select("conv_id", "depth", "n_turns", "words", "x", "y", a, b)
    before = [F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b")]
    return rows.select("conv_id", "depth", "n_turns", "words", "a", "b", *before)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """The trie of all conversations' openings.

    ``turns`` has conv_id, turn, role and text; see ``placed_turns`` for order, nulls and
    repeated rows.  ``conversations`` (conv_id) adds conversations without any turn, which end
    at the root.  A node's columns: its digest (a, b); conv_id, the smallest conversation that
    starts with it; depth; parent_conv_id; n_convs; n_children; n_leaves of its subtree; and
    saved_tokens, the words that its subtree need not hold again.  No conversations, no nodes.
    """
    rows = stored(opening_digests(turns), "openings")
    everyone = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in ("a", "b", "parent_a", "parent_b", "depth")], "conv_id", "n_convs", zero.alias("words"), F.lit(True).alias("high")
    )
    below = F.sum(F.col("n_turns") - F.col("depth") + 1)
    nodes = rows.groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "conv_id")], F.count("*").alias("n_convs"),
        F.min("words").alias("words"), (below > shard_turns).alias("high"),
    )
    nodes = stored(nodes.unionByName(root), "nodes")
    # A low node belongs to the shard of its highest low ancestor, which its first conversation passes as well.
    high = nodes.where("high").select("a", "b")
    tops = rows.join(high, ["a", "b"], "left_anti").groupBy("conv_id").agg(F.min_by(F.struct("a", "b"), "depth").alias("top"))
    shards = max(2 * turns.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / shard_turns))
    none = [zero.alias(c) for c in FIGURES]
    low = nodes.where("NOT high").join(tops, "conv_id").withColumn("shard", F.pmod(F.xxhash64("top"), F.lit(shards)))
    columns = ["a", "b", "parent_a", "parent_b", "depth", "conv_id", "n_convs", "words"]
    low = stored(low.select("shard", *columns, *none).groupBy("shard").applyInArrow(lambda t: add_up(t.drop("shard")), SUMMED), "subtrees")
    hanging = low.where("parent_conv_id IS NULL").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    # Above the shards there are at most as many nodes a level as there are shards.
    upper = nodes.where("high").join(hanging, ["a", "b"], "left").select(*columns, *[F.coalesce(c, zero).alias(c) for c in FIGURES])
    upper = stored(upper.groupBy().applyInArrow(add_up, SUMMED), "upper-nodes")
    parents = upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("upper_conv_id"))
    linked = low.join(parents, ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    shown = ["a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", *FIGURES]
    turnless = everyone.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select("conv_id", zero.alias("a"), zero.alias("b"))
    ends = rows.where("depth = n_turns").select("conv_id", "a", "b").unionByName(turnless)
    return PrefixTrie(linked.select(*shown).unionByName(upper.select(*shown)), ends)
