"""The trie of conversation prefixes against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablework.llm.prefix_trie import prefix_trie


def trie(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}`` by listing every prefix."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(conversations):
    return [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn int, role string, text string, part string"


@pytest.fixture(scope="module")
def conversations():
    """Made-up dialogues: branches at every depth, copies, two long ones and some without turns."""
    draw = random.Random(5)
    out = {}
    for c in range(300):
        out[c * 3 - 9] = [("user" if n % 2 else "system", draw.choice(["hé", "yes", "", "no\n"])) for n in range(draw.randint(0, 6))]
    long = [("user", f"turn {n % 7}") for n in range(3000)]
    out |= {5000: long, 4999: long[:2000] + [("user", "ends otherwise")] + long[:500], 7000: []}
    out |= {c: long[:3] for c in range(10_000, 19_000, 2)}
    return out


def test_trie_matches_listing_every_prefix(spark, conversations):
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == trie(conversations)


def test_missing_values_order_and_repeated_rows(spark):
    rows = [(1, None, None, "first", "a"), (1, 0, "user", None, "b"), (1, 0, "user", None, "b"), (None, 0, "user", "lost", "c"), (2, 5, "", "first", "d")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(4,), (12,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(none, ids).collect()} == trie({4: [], 12: []})
