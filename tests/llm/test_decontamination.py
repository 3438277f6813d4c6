"""Leaked items against trying every window, and recall for edited copies."""

import numpy as np
import pyarrow as pa

from mintscope.llm.decontamination import LEAST_WORDS, LeakFinder, drop_leaks, edits, find_leaks


def _plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_edit_distance():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, text = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 12))
        assert edits(item, text) == _plain_edits(item, text)


def test_recall_of_edited_copies():
    rng = np.random.default_rng(5)
    common = ["the", "of", "and", "in"]

    def words(n):
        return [common[rng.integers(4)] if rng.random() < 0.3 else f"w{rng.integers(5000)}" for _ in range(n)]

    items = [words(rng.integers(12, 70)) for _ in range(150)]
    for share, least in ((0, 1), (0.05, 0.97), (0.15, 0.9)):
        texts = []
        for item in items:
            copy = list(item)
            for _ in range(int(share * len(item))):
                k = rng.integers(len(copy))
                copy[k : k + rng.integers(2)] = words(rng.integers(2))
            texts.append(" ".join(words(80) + copy + words(rng.integers(40))).title() + ".")
        found = LeakFinder([" ".join(item) for item in items]).find(pa.array(texts))
        assert np.mean([i in {r for r, j, *_ in found if r == j} for i in range(len(items))]) >= least
        assert all(row == i for row, i, *_ in found)


def test_short_items_are_found_by_exact_copies():
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(list("abc"), rng.integers(0, 30))) for _ in range(60)]
    items = [" ".join(rng.choice(list("abc"), rng.integers(0, LEAST_WORDS))) for _ in range(40)]
    want = []
    for row, text in enumerate(texts):
        for i, item in enumerate(items):
            at = f" {text} ".find(f" {item} ") if item else -1
            if at >= 0:
                want.append((row, i, 0, len(text[:at].split())))
    finder = LeakFinder(items)
    assert want and finder.find(pa.array(texts)) == want
    assert finder.find(pa.array(texts), short=False) == []


def test_odd_rows(spark, odd_docs, no_docs):
    leak = " ".join(f"q{i}" for i in range(20))
    docs = odd_docs.unionByName(spark.createDataFrame([(70, f"x. {leak.upper()}!", "s", 1, "k")], odd_docs.schema))
    items = spark.createDataFrame([(1, leak), (1, leak), (2, None), (3, ""), (4, "one two")], "item_id long, text string")
    assert sorted(find_leaks(docs, items).collect()) == [(3, 4, 0, 0), (70, 1, 0, 1), (70, 1, 0, 1)]
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == 8
    assert find_leaks(no_docs, items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0
