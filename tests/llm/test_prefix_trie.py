from __future__ import annotations

import hashlib
import random
import re

import pytest

from cashlane.llm import prefix_trie
from cashlane.llm.prefix_trie import end_digests, shared_prefixes


def expected(conversations):
    """Figures of all nodes by plain counting; ``conversations`` maps conv_id to its list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(n) == len(node) + 1 for n in below), sum(not any(m[:-1] == n for m in below if m) for n in below),
                     sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(turns, ids=None):
    nodes, ends = shared_prefixes(turns, ids)
    none = hashlib.sha256(b"").hexdigest()
    rows = nodes.join(end_digests(ends), "node", "left").fillna({"ends_sha256": none}).drop("node").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("seed, share, block", [(1, 0.001, 1024), (2, 0.2, 4)])
def test_nodes_equal_plain_counting(spark, monkeypatch, seed, share, block):
    monkeypatch.setattr(prefix_trie, "CROWDED_SHARE", share)
    monkeypatch.setattr(prefix_trie, "_ID_BLOCK", block)
    draw = random.Random(seed)
    # Made-up chat turns; few different ones, so that many conversations begin or end alike.
    turns = [("user", "hello there"), ("user", "hello\tthere "), ("assistant", "how can I help you"), ("", "")]
    conversations = {c: draw.choices(turns, [5, 1, 2, 1], k=draw.choice([0, 1, 2, 3, 5])) for c in draw.sample(range(-50, 5000), 150)}
    conversations |= {9000 + i: [("user", "hello there")] for i in range(60)} | {8000: [("user", "one " * 300)] * 150}
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS node", "2 AS depth", "3 AS words")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id long")
    assert found(frame, ids) == expected(conversations)


def test_odd_rows(spark):
    # Made-up turns: repeated rows, repeated turn numbers, and rows without conv_id.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found(frame) == expected({1: [("user", "a")] * 2, 2: [("user", "a")] * 2})
    assert found(frame.limit(0)) == []
