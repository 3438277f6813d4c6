"""Removal of repeated passages against looking at every window."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mintscope.llm import repeats, substrings, suffixes
from mintscope.llm.substrings import FmIndex, remove_repeated_passages, repeated_windows


def made_up_docs(seed):
    """Texts of few different words with copies, near copies, a common passage and inner repeats."""
    rng = random.Random(seed)

    def words(n):
        return [rng.choice(["a", "of", "é", "the"]) + str(rng.randrange(40)) for _ in range(n)]

    passage, base = words(50), words(90)
    docs = [words(rng.randrange(120)) for _ in range(25)]
    docs += [words(9) + passage[: rng.randrange(30, 51)] + words(5) for _ in range(12)]
    docs += [[w if rng.random() > 0.01 else "x" for w in base] for _ in range(12)]
    docs += [base, base, words(20) * 5, ["same"] * 80, [], words(34), passage[:35]]
    return [(i, re.sub(" ", lambda _: rng.choice([" ", " ", "\n", "  "]), " ".join(d))) for i, d in enumerate(docs)]


def test_index_counts_windows():
    rng = np.random.default_rng(1)
    codes = np.append(rng.integers(1, 4, 500), 0)
    starts = np.arange(len(codes) - 8)
    often = Counter(tuple(codes[i : i + 7]) for i in range(len(codes) - 6))
    found = repeated_windows(FmIndex(codes, 7), codes, starts, 7)
    assert found.tolist() == [often[tuple(codes[i : i + 7])] > 1 for i in starts]


def _without_passages(docs, length):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in docs]
    often = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - length + 1) if often[tuple(words[i : i + length])] > 1 for k in range(length)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone).encode()))
    return out


@pytest.mark.parametrize("seed, index_units", [(1, 1_500_000), (2, 100)])
def test_passages(spark, monkeypatch, seed, index_units):
    monkeypatch.setattr(repeats, "INDEX_UNITS", index_units)
    docs = made_up_docs(seed)
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    wanted = _without_passages([text for _, text in docs], substrings.LENGTH)
    assert [(r.n_units, r.n_removed, bytes(r.kept)) for r in sorted(got, key=lambda r: r.doc_id)] == wanted


@pytest.mark.parametrize("unit, length, run", [(repeats.WORDS, 35, 8), (repeats.BYTES, 100, 24)])
def test_no_key_has_more_than_an_index_holds(spark, monkeypatch, unit, length, run):
    monkeypatch.setattr(repeats, "INDEX_UNITS", 1000)
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(40))
    docs = [(i, " ".join([str(rng.random()), passage, *(str(rng.random()) for _ in range(40))])) for i in range(60)]
    rows = repeats.identified(spark.createDataFrame(docs, "doc_id long, text string"))
    pieces = repeats.repeated_pieces(rows, unit, length, run).select("key", "content", "size").distinct().collect()
    sizes = Counter()
    for piece in pieces:
        sizes[piece.key] += piece.size
    assert pieces and max(sizes.values()) <= 1000


def test_odd_rows_of_passages(odd_docs, no_docs):
    got = sorted((r.doc_id or 0, r.n_units, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(odd_docs).collect())
    rows = odd_docs.collect()
    wanted = _without_passages([r.text for r in rows], 35)
    assert got == sorted((r.doc_id or 0, *w) for r, w in zip(rows, wanted, strict=True))
    assert remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("codes", [1, 2, 5, 200])
def test_suffixes_are_sorted(monkeypatch, codes):
    monkeypatch.setattr(suffixes.BucketQueue.__init__, "__defaults__", (50,))  # most of it on disk
    rng = np.random.default_rng(codes)
    text = np.append(rng.integers(1, codes + 1, 400), 0).astype(np.int16)
    text[100:180] = text[200:280]
    assert suffixes.sort_suffixes(text, 400).tolist() == sorted(range(401), key=lambda i: text[i:].tolist())


def _without_earlier(docs, length):
    first = {}
    for i, text in sorted(docs):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k : k + length], (i, k))
    out = []
    for i, text in docs:
        gone = {k + j for k in range(len(text) - length + 1) if first[text[k : k + length]] != (i, k) for j in range(length)}
        out.append((i, len(text), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(text) if k not in gone)))
    return out


@pytest.mark.parametrize("seed, index_units", [(3, 1_500_000), (4, 100)])
def test_strings(spark, monkeypatch, seed, index_units):
    monkeypatch.setattr(repeats, "INDEX_UNITS", index_units)
    docs = made_up_docs(seed)
    random.Random(seed).shuffle(docs)
    got = suffixes.remove_earlier_strings(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(_without_earlier([(i, t.encode()) for i, t in docs], 100))


def test_odd_rows_of_strings(odd_docs, no_docs):
    rows = [(-1 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    got = suffixes.remove_earlier_strings(odd_docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(_without_earlier(rows, 100))
    assert suffixes.remove_earlier_strings(no_docs).count() == 0
