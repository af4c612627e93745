"""The trie of conversations against a dictionary of all their prefixes."""

import collections
import hashlib
import re

import numpy as np


def plain_trie(conversations):
    """Every prefix of every conversation with its figures, by smallest member and depth."""
    members = collections.defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, names in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(names) - 1) * words
            leaves[node[:depth]] += children[node] == 0
    ends = lambda node, names: ",".join(str(c) for c in sorted(names) if len(conversations[c]) == len(node))
    return {
        (min(names), len(node)): (
            min(members[node[:-1]]) if node else None, len(names), children[node], leaves[node], saved[node],
            hashlib.sha256(ends(node, names).encode()).hexdigest(),
        )
        for node, names in members.items()
    }


def trie_of(spark, conversations, block, **options):
    from pitwall.llm.conversation_trie import conversation_trie

    rows = [(c, None if i == 0 else i, *turn, "x", "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string, size string").repartition(3)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return {tuple(r)[:2]: tuple(r)[2:] for r in conversation_trie(turns, everyone, block=block).collect()}


def test_every_prefix_is_a_node(spark):
    # made-up chat turns
    rng = np.random.default_rng(7)
    turn = lambda: (str(rng.choice(["user", "model"])), " ".join(rng.choice(["yes", "no", "why"], rng.integers(0, 3))))
    shared = [turn() for _ in range(9)]
    conversations = {i: shared[: rng.integers(0, 10)] + [turn() for _ in range(rng.integers(0, 4))] for i in range(60)}
    conversations |= {100 + i: shared for i in range(30)} | {200: [], 201: shared * 4, 202: shared * 4}
    for block in (1, 3, 8):
        assert trie_of(spark, conversations, block) == plain_trie(conversations)


def test_long_conversations_are_run_through_in_stretches(spark, monkeypatch):
    from pitwall.llm import conversation_trie

    monkeypatch.setattr(conversation_trie, "STRETCH", 2)
    turns = [("user", f"turn {i % 5}") for i in range(40)]  # made-up chat turns
    conversations = {1: turns, 2: turns[:25] + [("user", "other")], 3: turns, 4: turns[:1]}
    assert trie_of(spark, conversations, 3) == plain_trie(conversations)


def test_nulls_read_as_empty_and_no_rows_give_no_node(spark):
    from pitwall.llm.conversation_trie import conversation_trie

    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (2, 5, "", ""), (2, 5, "", ""), (None, 1, "user", "nobody's")]  # made-up chat turns
    got = {(r.conv_id, r.depth): r.n_convs for r in conversation_trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (2, 2): 1}
    assert conversation_trie(spark.createDataFrame([], schema)).collect() == []
