"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and
an assistant's turn.  Turns can be kept, given another role, deleted or inserted, each at a
cost.  The cheapest repair is a lightest derivation: an item says that the first i turns have
been dealt with and which role may follow, and rules derive new items from an item and an
edit.  Items wait in an agenda and leave it in the order of (cost, edits as letters).  Edits
never make a derivation lighter, so the first time an item leaves, its derivation is the
lightest one, and the search ends with the goal.

Long conversations are cut into runs.  Each run is solved from every state that it may start
in, and the runs' results are derived into one in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.llm.turns import placed_turns
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

# Turns that are solved together.
RUN_TURNS = 500
DELETE, REROLE, INSERT, CUT_SHORT = 4, 3, 3, 3
# What may follow in each state, and the state after it.  A conversation may end in the first and the last state.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
FOLLOWS = {EMPTY: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
SOUND = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
# Faults of a turn, in the order in which they are looked for.
FAULTS = ("blank", "duplicate", "truncated")
SPACE = r"\x20\x09-\x0D"


class Repairs(NamedTuple):
    """``summary``: faults, cost and edits per conversation; ``turns``: the repaired conversations."""

    summary: DataFrame
    turns: DataFrame


def fault_columns() -> Column:
    """The first fault of a turn as 1, 2 or 3, or 0 for none."""
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    ended = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    return F.when(blank, 1).when(F.col("place") > F.col("first_said"), 2).when(~ended, 3).otherwise(0)


def lightest(initials: str, faults: list[int], start: int) -> dict[int, tuple[int, str]]:
    """For each state in which the turns can end: the cost and edits of the lightest way there from ``start``.

    Edits are K (keep), R (other role), D (delete) and I (insert).
    """
    n, done, ends = len(initials), set(), {}
    agenda = [(0, "", 0, start)]
    while agenda and len(ends) < len(FOLLOWS):
        cost, edits, i, state = heapq.heappop(agenda)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == n:
            ends[state] = (cost, edits)
        else:
            heapq.heappush(agenda, (cost + DELETE, edits + "D", i + 1, state))
        for role, after in FOLLOWS[state].items():
            if role in ROLES:
                heapq.heappush(agenda, (cost + INSERT, edits + "I", i, after))
            if i < n and faults[i] in (0, 3):
                extra = CUT_SHORT if faults[i] else 0
                if initials[i] == role:
                    heapq.heappush(agenda, (cost + extra, edits + "K", i + 1, after))
                elif role in ROLES:
                    heapq.heappush(agenda, (cost + extra + REROLE, edits + "R", i + 1, after))
    return ends


def edited(initials: str, edits: str, state: int) -> tuple[list[tuple[int | None, str | None, str]], int]:
    """The turns that edits leave, as (turn's place or None, new role or None, edit), and the state after them."""
    out, i = [], 0
    for edit in edits:
        if edit == "K":
            state = FOLLOWS[state][initials[i]]
            out.append((i, None, edit))
        elif edit != "D":
            role = next(r for r in FOLLOWS[state] if r in ROLES)
            state = FOLLOWS[state][role]
            out.append((i if edit == "R" else None, ROLES[role], edit))
        i += edit != "I"
    return out, state


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per run of turns: role initials, faults and the ways through it."""
    key, initials, faults = None, [], []

    def solved() -> tuple:
        starts = [EMPTY] if key[1] == 0 else list(FOLLOWS)
        ways = [(a, b, *way) for a in starts for b, way in lightest("".join(initials), faults, a).items()]
        return (*key, "".join(initials), [faults.count(f) for f in (1, 2, 3)], ways)

    names = ["conv_id", "run", "initials", "faults", "ways"]
    for batch in batches:
        out = []
        for conv_id, run, initial, fault in zip(*(batch[c].tolist() for c in ("conv_id", "run", "initial", "fault")), strict=True):
            if (conv_id, run) != key:
                if key:
                    out.append(solved())
                key, initials, faults = (conv_id, run), [], []
            initials.append(initial)
            faults.append(fault)
        yield pd.DataFrame(out, columns=names)
    if key:
        yield pd.DataFrame([solved()], columns=names)


RUNS = "conv_id long, run long, initials string, faults array<long>, ways array<struct<start:int,stop:int,cost:long,edits:string>>"


def _joined(runs: list[tuple]) -> tuple[int, list[str]]:
    """Cost and edits (per run) of the lightest way through all runs of a conversation."""
    best = {EMPTY: (0, "", ())}
    for ways in runs:
        ahead: dict[int, tuple] = {}
        for way in ways:
            if way["start"] in best:
                cost, edits, parts = best[way["start"]]
                found = (cost + way["cost"], edits + way["edits"], (parts, way["edits"]))
                ahead[way["stop"]] = min(ahead.get(way["stop"], found), found, key=lambda x: x[:2])
        best = ahead
    cost, _, parts = min((best[s] for s in (EMPTY, ANSWERED) if s in best), key=lambda x: x[:2])
    chosen = []
    while parts:
        parts, edits = parts
        chosen.append(edits)
    return cost, chosen[::-1]


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per run: its share of the conversation's figures, its edits and the turns they leave."""
    key, runs = None, []

    def chosen() -> list[tuple]:
        cost, parts = _joined([r[3] for r in runs])
        out, state, before = [], EMPTY, ""
        for (run, initials, faults, _), edits in zip(runs, parts, strict=True):
            joints = before + initials
            illegal = sum(joints[i : i + 2] not in SOUND for i in range(len(joints) - 1))
            left, state = edited(initials, edits, state)
            turns = [(n, None if i is None else run * RUN_TURNS + i, role, edit) for n, (i, role, edit) in enumerate(left)]
            out.append((key, run, *map(int, faults), illegal, cost if run == 0 else 0, edits, turns))
            before = initials[-1]
        return out

    names = ["conv_id", "run", *FAULTS, "illegal", "cost", "edits", "turns"]
    for batch in batches:
        out = []
        for conv_id, *rest in zip(*(batch[c].tolist() for c in ("conv_id", "run", "initials", "faults", "ways")), strict=True):
            if conv_id != key:
                if runs:
                    out += chosen()
                key, runs = conv_id, []
            runs.append(tuple(rest))
        yield pd.DataFrame(out, columns=names)
    if runs:
        yield pd.DataFrame(chosen(), columns=names)


CHOSEN = (
    "conv_id long, run long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
    "turns array<struct<nth:long,place:long,role:string,edit:string>>"
)


def repair(turns: DataFrame) -> Repairs:
    """Faults and the cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text; see ``placed_turns`` for order, nulls and
    repeated rows.  A turn is blank, or repeats an earlier one of its conversation, or ends
    without a full stop, exclamation or question mark; the first fault counts.  Blank and
    repeated turns must go (4).  Another role costs 3, an inserted empty turn 3, and a
    truncated turn that stays 3.  Of equally cheap repairs the one whose edits come first
    in the alphabet is taken.  ``gaps`` counts turn numbers missing between the first and
    last, ``illegal`` neighbours whose roles can't follow each other.  A role counts by its
    first letter.
    """
    placed = stored(placed_turns(turns), "placed-turns")
    marks = [F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit("second"), "role", "text").alias("y")]
    said = placed.select("conv_id", *marks, "place").groupBy("conv_id", "x", "y").agg(F.min("place").alias("first_said"))
    marked = placed.select("conv_id", "place", "role", "text", *marks).join(said, ["conv_id", "x", "y"])
    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    rows = marked.select(
        "conv_id", F.floor(F.col("place") / RUN_TURNS).alias("run"), "place", initial.alias("initial"), fault_columns().alias("fault")
    )
    key = ["conv_id", "run"]
    solved = rows.repartition(*key).sortWithinPartitions(*key, "place").mapInPandas(_runs, RUNS)
    chosen = stored(solved.repartition("conv_id").sortWithinPartitions(*key).mapInPandas(_conversations, CHOSEN), "repairs")
    sums = chosen.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in (*FAULTS, "illegal", "cost")],
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run", "edits"))), lambda x: x["edits"]), "").alias("audit"),
    )
    numbers = placed.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    left = chosen.select("conv_id", "run", F.explode("turns").alias("t")).select("conv_id", "run", "t.nth", "t.place", "t.role", "t.edit")
    texts = placed.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    repaired = left.join(texts, ["conv_id", "place"], "left").select(
        "conv_id", "run", "nth", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
    return Repairs(sums.join(numbers, "conv_id"), repaired)
