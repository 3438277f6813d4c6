"""Near-duplicate groups against comparing the shingle sets of every pair."""

import random

import pytest

from mintscope.llm import minhash
from mintscope.llm.minhash import near_duplicate_groups


def _set(text, width=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _groups(rows):
    """Expected ``(doc_id, n_shingles, component_id)``."""
    sets = [_set(text) for _, text in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = {x: min((rows[k][0] for k in range(len(rows)) if label[k] == x and rows[k][0] is not None), default=None) for x in label}
    return sorted((str(rows[k][0]), len(sets[k]), ids[label[k]]) for k in range(len(rows)))


def _found(docs):
    return sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect())


def _edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice("uvwxyz") * rng.randint(1, 9)
    return " ".join(words)


@pytest.mark.parametrize("part", [minhash.PART, 1500])
def test_groups(spark, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART", part)
    rng = random.Random(part)
    rows = []
    for size, edits in ((70, 5), (25, 3), (3, 1), (4, 6), (2, 0)):
        base = [f"w{rng.randrange(500)}" for _ in range(100)]
        rows += [(rng.randrange(10**6), _edited(rng, base, rng.randint(0, edits))) for _ in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(docs.repartition(4)) == _groups(rows)


def test_odd_documents(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    rows += [(11, "A b"), (12, "a  B"), (13, "a b c d"), (14, "a b c d a b c d"), (5, "another text under a used id"), (6, "Another text under A used id")]
    assert _found(spark.createDataFrame(rows, "doc_id long, text string")) == _groups(rows)


def test_no_documents(spark, no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
