"""The trie against a plain walk over all prefixes; all chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from mintscope.llm import prefix_trie
from mintscope.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int, x string"


def _expected(talks):
    """``talks``: conversation id to its list of (role, text)."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].add(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


def _found(trie):
    return sorted((tuple(r) for r in trie.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("bits,piece", [(10, 20_000), (1, 3)])
def test_nodes(spark, monkeypatch, bits, piece):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", bits)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    rng = random.Random(bits)
    talks = {}
    for conv in range(60):
        turns = [(rng.choice("ab"), rng.choice(["x y", "x"])) for _ in range(rng.choice([1, 2, 3, 5, 9, 17]))]
        copied = talks[rng.choice(sorted(talks))] if talks else []
        talks[rng.randrange(10**4) - 5] = (copied[: rng.randrange(len(copied) + 1)] + turns) if rng.random() < 0.7 else copied or turns
    rows = [(conv, 3 * k - 1, *turn, 7, "x") for conv, turns in talks.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert _found(conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))) == _expected(talks)


def test_nulls_repeats_and_conversations_without_turns(spark):
    rows = [
        (1, None, None, "hello"), (1, 0, "user", None), (2, 5, "", "hello"), (2, 6, "user", ""), (2, 6, "user", ""),
        (3, 0, "user", "word " * 5000), (None, 0, "user", "nowhere"),
    ]
    talks = {1: [("", "hello"), ("user", "")], 2: [("", "hello"), ("user", ""), ("user", "")], 3: [("user", "word " * 5000)], 0: []}
    turns = spark.createDataFrame([(*r, 1, None) for r in rows], SCHEMA)
    assert _found(conversation_trie(turns, spark.createDataFrame([(0,), (3,), (None,)], "conv_id long"))) == _expected(talks)
    assert conversation_trie(turns.limit(0)).count() == 0
