"""The conversation trie against one built by plain loops. All turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from epiframe.llm import turn_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, key string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(own) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node],
                    saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, conversations):
    turns = [(c, n, role or None, text or None, "x") for c, own in conversations.items() for n, (role, text) in enumerate(own)]
    trie = turn_trie.build_trie(spark.createDataFrame(turns, TURNS).repartition(3),
                                spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    return sorted((tuple(r) for r in trie.collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Shared openings, copies, conversations that end inside others, empty ones and turns, and negative ids."""
    rng = random.Random(4)
    out = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é𝄞", "hello"])) for _ in range(rng.randint(0, 4))]
           for c in range(-5, 80)}
    deep = [("user", f"turn {n % 7}") for n in range(30)]
    out |= {1000 + n: deep[:rng.randint(0, 30)] + [("user", f"own {n % 3}")] * rng.randint(0, 2) for n in range(25)}
    return out | {2000: deep, 2001: deep, 3500: deep}


def test_nodes(spark, conversations):
    assert built(spark, conversations) == plain_trie(conversations)


def test_many_bands_give_the_same_sums(spark, conversations, monkeypatch):
    monkeypatch.setattr(turn_trie, "BAND", 2)
    monkeypatch.setattr(turn_trie, "BLOCK", 3)
    assert built(spark, conversations) == plain_trie(conversations)


def test_repeated_turn_numbers_and_no_conversations(spark):
    rows = [(1, None, "user", "b", None), (1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, None, "user", "b", None)]
    trie = turn_trie.build_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(1,), (2,), (2,)], "conv_id bigint"))
    assert sorted((r.depth, r.n_convs) for r in trie.collect()) == [(0, 2), (1, 2), (2, 1), (3, 1)]
    nothing = spark.createDataFrame([], TURNS)
    assert turn_trie.build_trie(nothing, nothing).count() == 0
