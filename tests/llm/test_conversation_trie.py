"""The conversation trie against one built from whole conversations in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shelfheat.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def _trie(conversations: dict[int, list]) -> list[tuple]:
    passing = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            passing[tuple(turns[:depth])].append(number)
    children = defaultdict(list)
    for node in passing:
        if node:
            children[node[:-1]].append(node)
    rows, totals = [], {}
    for node in sorted(passing, key=len, reverse=True):
        own = (len(passing[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = children[node]
        totals[node] = (not below) + sum(totals[at][0] for at in below), own + sum(totals[at][1] for at in below)
        ends = ",".join(str(number) for number in sorted(passing[node]) if len(conversations[number]) == len(node))
        rows.append((min(passing[node]), len(node), min(passing[node[:-1]]) if node else None, len(passing[node]),
                     len(below), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("piece_nodes,block_turns", [(10_000, 10_000), (7, 4)])
def test_trie_equals_plain_python(spark, monkeypatch, piece_nodes, block_turns):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block_turns)
    draw = random.Random(8)
    # Made up: few different turns, so that beginnings repeat; copies, a long conversation and odd values.
    turns = [(role, text) for role in ("user", "assistant", None) for text in ("hi there", "", None, "so\x0bbe it", "é 中")]
    rows = [(number, k, *draw.choice(turns[:6])) for number in range(60) for k in range(draw.randint(1, 6))]
    rows += [(number, k, "user", "copy") for number in range(100, 130) for k in (1, 2)]
    rows += [(200, k, *draw.choice(turns)) for k in range(90)] + [(201, None, "user", "hi there"), (201, 0, "user", ""), (201, 0, "user", "")]
    want = defaultdict(list)
    for number, turn, role, text in rows:
        want[number].append((turn is not None, turn or 0, role or "", text or ""))
    want = {number: [turn[2:] for turn in sorted(held)] for number, held in want.items()} | {-5: []}
    table = spark.createDataFrame([(*row, "x", 1) for row in [*rows, (None, 1, "user", "lost")]], SCHEMA).repartition(5)
    numbered = conversation_trie.number_turns(table)
    without_turns = spark.createDataFrame([(-5,), (3,), (None,)], "conv_id long")
    got = conversation_trie.conversation_trie(numbered, without_turns, piece_nodes)
    assert sorted(map(tuple, got.collect()), key=repr) == _trie(want)


def test_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(conversation_trie.number_turns(table)).count() == 0


def test_subtree_sums_of_random_forests():
    draw = np.random.default_rng(2)
    chain, star = np.arange(-1, 4999), np.array([-1] + [0] * 999)
    for parent in (chain, star, *(np.array([-1, *(draw.integers(-1, at) for at in range(1, 300))]) for _ in range(20))):
        own = draw.integers(0, 9, (len(parent), 2))
        want, weight = own.copy(), np.ones(len(parent), int)
        for at in range(len(parent) - 1, -1, -1):
            if parent[at] >= 0:
                want[parent[at]] += want[at]
                weight[parent[at]] += weight[at]
        assert (conversation_trie.split_at_centroids(parent, weight, own) == want).all()
