"""The trie of shared openings against one built from dictionaries (all turns are made up)."""

import numpy as np
import pytest

from cardsentry.llm.prefix_trie import NodeTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations):
    """{opening: (conv_id, parent's conv_id, n_convs, n_children, n_leaves, saved words)}"""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(conv_id)
    found = {}
    for opening, own in members.items():
        below = [x for x in members if x[: len(opening)] == opening]
        children = [x for x in below if len(x) == len(opening) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        parent = min(members[opening[:-1]]) if opening else None
        found[opening] = (min(own), len(opening), parent, len(own), len(children), len(leaves), saved)
    return found


@pytest.mark.parametrize("shard_turns", [20, 20_000])
def test_figures_equal_a_plain_trie(spark, shard_turns):
    rng = np.random.default_rng(4)
    said = [("user", "hello there"), ("assistant", "good day to you"), ("user", ""), ("", "one two  three")]
    conversations = {i: [said[j] for j in rng.integers(0, 4, rng.integers(0, 6))] for i in range(60)}
    conversations |= {100 + i: [said[0]] * 12 for i in range(30)}  # copies
    rows = [(c, t, role or None, text or None, 9) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's", 9))
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = trie.nodes.collect()
    assert sorted((tuple(r[c] for c in columns) for r in nodes), key=repr) == sorted(plain_trie(conversations).values(), key=repr)
    depth = {(r["a"], r["b"]): r["depth"] for r in nodes}
    assert {r["conv_id"]: depth[r["a"], r["b"]] for r in trie.ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_no_conversations_make_no_nodes(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()


def test_long_conversations_and_missing_turn_numbers(spark):
    rows = [(c, t, "user", str(t), 0) for c in (1, 2) for t in range(2500)] + [(3, None, "user", "0", 0), (3, 0, "user", "1", 0)]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=100).nodes
    assert nodes.count() == 2501
    found = {r["depth"]: r for r in nodes.where("depth IN (0, 1, 2, 3, 2500)").collect()}
    assert [found[d]["n_convs"] for d in (0, 1, 2, 3, 2500)] == [3, 3, 3, 2, 2]
    assert found[0]["saved_tokens"] == 2 + 2 + 2498


def test_every_digest_has_a_slot_of_its_own():
    rng = np.random.default_rng(6)
    a, b = rng.integers(-(2**62), 2**62, (2, 5000))
    table = NodeTable(a, b)
    assert sorted(table.find(a, b)) == list(range(5000))
    assert (table.find(b, a) == -1).all()
    with pytest.raises(ValueError):
        NodeTable(np.zeros(2, "int64"), np.zeros(2, "int64"))
