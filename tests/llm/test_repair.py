"""Conversation repair against trying every sequence of edits (all turns are made up)."""

import re
from itertools import product

import numpy as np

from cardsentry.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
ROLES = {"u": "user", "a": "assistant", "s": "system", "-": None}


def cheapest(initials, faults, most_inserts=3):
    """(cost, edits) of the best of all edit sequences; roles are chosen afterwards in every possible way."""
    found = []
    for length in range(len(initials), len(initials) + most_inserts + 1):
        for edits in product("DIKR", repeat=length):
            if edits.count("I") != length - len(initials):
                continue
            cost, roles, i = 0, [], 0
            for edit in edits:
                if edit == "I":
                    cost, roles = cost + 3, [*roles, "ua"]
                    continue
                if edit == "D":
                    cost += 4
                elif faults[i] in (1, 2):
                    break
                else:
                    cost += 3 * (edit == "R") + 3 * (faults[i] == 3)
                    roles.append(initials[i] if edit == "K" else "ua")
                i += 1
            else:
                if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in product(*roles)):
                    found.append((cost, "".join(edits)))
    return min(found)


def test_lightest_derivation_equals_all_edits():
    rng = np.random.default_rng(7)
    for _ in range(60):
        n = int(rng.integers(0, 5))
        initials, faults = "".join(rng.choice(list("uuaas-"), n)), rng.choice([0, 0, 0, 1, 2, 3], n).tolist()
        ends = repair.lightest(initials, faults, repair.EMPTY)
        assert min(ends[repair.EMPTY], ends[repair.ANSWERED]) == cheapest(initials, faults)


def test_runs_join_to_the_same_repair():
    rng = np.random.default_rng(8)
    for _ in range(40):
        initials, faults = "".join(rng.choice(list("uuaas-"), 40)), rng.choice([0, 0, 0, 1, 2, 3], 40).tolist()
        whole = repair.lightest(initials, faults, repair.EMPTY)
        runs = []
        for at in range(0, 40, 7):
            part = initials[at : at + 7], faults[at : at + 7]
            ways = [(a, b, *way) for a in range(4) for b, way in repair.lightest(*part, a).items()]
            runs.append([dict(zip(("start", "stop", "cost", "edits"), way, strict=True)) for way in ways])
        cost, edits = repair._joined(runs)
        assert (cost, "".join(edits)) == min(whole[repair.EMPTY], whole[repair.ANSWERED])


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye."),
        (2, None, "system", "Be kind."), (2, 3, "user", " \t"), (2, 4, "user", "Why? \n"), (2, 5, "user", "Because"),
        (3, 0, None, None), (None, 0, "user", "x."),
    ]
    found = repair.repair(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA))
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r["conv_id"]: [r[c] for c in figures] for r in found.summary.collect()} == {
        1: [2, 0, 1, 0, 1, 7, "KKDKI"],
        2: [0, 1, 0, 1, 2, 10, "KDKR"],
        3: [0, 1, 0, 0, 0, 4, "D"],
    }
    turns = found.turns.orderBy("conv_id", "run", "nth").collect()
    assert [(r["role"], r["text"]) for r in turns if r["conv_id"] == 1] == [
        ("user", "Hi."), ("assistant", "Hello!"), ("user", "Bye."), ("assistant", "")
    ]


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, t, "ua"[t % 2], f"Turn {t}.", 0) for t in range(1201)]
    found = repair.repair(spark.createDataFrame(rows, SCHEMA))
    only = found.summary.first()
    assert (only["cost"], only["illegal"], only["audit"]) == (3, 0, "K" * 1201 + "I")
    assert found.turns.count() == 1202
    assert repair.repair(spark.createDataFrame([], SCHEMA)).summary.isEmpty()
