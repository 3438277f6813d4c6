"""Fingerprints and their groups against comparing every pair."""

import random

import numpy as np
import pytest
import xxhash

from mintscope.llm.simhash import close_fingerprints, close_groups, fingerprint, keep_one_of_each, near_duplicates


def _bits(text, width=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, k):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= k and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", ["", "One", "One two", "Ä B c\x0bd A b C\xa0D e", "a b c a b c a b c d"])
def test_fingerprint(text):
    assert int.from_bytes(fingerprint(text.encode()), "big") == _bits(text)


def _cluster(rng, base, n):
    values = {base}
    while len(values) < n:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64))
    return values


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_join_exactly_the_close_ones(spark, max_bits):
    rng = random.Random(max_bits)
    values = set()
    for n in (1, 1, 5, 30, 90):
        values |= _cluster(rng, rng.getrandbits(64), n)
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = close_fingerprints(spark.createDataFrame(rows, "fingerprint long"), max_bits).collect()
    wanted = _groups(values, max_bits)
    joined = {v: v for v in values}

    def root(x):
        while joined[x] != x:
            x = joined[x]
        return x

    for r in links:
        a, b = r.src % (1 << 64), r.dst % (1 << 64)
        assert wanted[a] == wanted[b]
        a, b = sorted((root(a), root(b)))
        joined[b] = a
    assert {v: root(v) for v in values} == wanted


def test_large_groups():
    rng = random.Random(5)
    base = rng.getrandbits(64)
    values = [base ^ sum(1 << b for b in rng.sample(range(20), rng.choice([1, 4, 5]))) for _ in range(120)]
    values = sorted(set(values))
    label = close_groups(np.array(values, np.uint64), 2)
    assert [values[i] for i in label] == [_groups(values, 2)[v] for v in values]


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    texts = odd_docs.collect()
    assert sorted((r.doc_id or 0, r.fingerprint % 2**64) for r in rows) == sorted((r.doc_id or 0, _bits(r.text)) for r in texts)
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 9]
    assert near_duplicates(no_docs).count() == 0 and keep_one_of_each(no_docs).count() == 0
