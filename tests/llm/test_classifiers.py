"""Learned scores: the chain and the kernel against brute force, and accuracy on held-out documents."""

from itertools import combinations, product
from zlib import crc32

import numpy as np
import pytest

from mintscope.llm import line_quality, toxicity
from mintscope.llm.corpus import held_out, labelled_sample, read_corpus


def test_messages_match_all_labellings():
    rng = np.random.default_rng(2)
    odds, moves = rng.normal(size=5), rng.normal(size=(2, 2))
    model = line_quality.LineModel(np.zeros(0), moves)
    forward, backward = model.messages(odds[None, :], np.ones((1, 5), bool))
    good, total = np.zeros(5), 0.0
    for y in product((0, 1), repeat=5):
        weight = np.exp(odds @ y + sum(moves[a, b] for a, b in zip(y, y[1:], strict=False)))
        good, total = good + weight * np.array(y), total + weight
    assert np.allclose(1 / (1 + np.exp(-(forward + backward)[0])), good / total)


def _kernel(a, b):
    def spread(text):
        for places in combinations(range(len(text)), toxicity.DEPTH):
            yield "".join(text[i] for i in places), toxicity.DECAY ** (places[-1] - places[0] + 1)

    return sum(x * y for s, x in spread(a) for t, y in spread(b) if s == t)


def test_kernel_adds_up_common_subsequences():
    words = ["abracadabra", "abcabd", "badcab", "abd", "x"]
    got = toxicity.subsequence_kernel(toxicity._codes(words), "abcad")
    assert np.allclose(got, [_kernel(w, "abcad") for w in words], rtol=1e-4)


def _made_up(rng, insult):
    words = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(30)]
    if insult:
        words[rng.integers(30)] = insult
    return " ".join(words[:15]) + ".\n" + " ".join(words[15:])


def test_insults_with_gaps_are_found():
    # "grobnik" stands for an insult; it is made up for the test.
    rng = np.random.default_rng(0)
    sample = [(_made_up(rng, "grobnik" if i % 2 else None), i % 2) for i in range(120)]
    model = toxicity.fit(sample)
    found = model.toxicity([_made_up(rng, w) for w in ("grobnik", "grobbnik", "grobn*ik", "g r o b n i k", None, None)] + ["", "x" * 999 + "grobnik"])
    assert [score >= 0.5 for score in found] == [True] * 4 + [False] * 3 + [True]


def test_words_that_clean_texts_hold_once_are_found_when_frequent():
    # Words on "tolnir" stand for insults; they are made up for the test.
    rng = np.random.default_rng(1)

    def text(times):
        words = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(120)]
        for k in rng.choice(120, times, replace=False):
            words[k] = "tolnir" + "".join(rng.choice(list("aeiou"), 2))
        return ". ".join(" ".join(words[k : k + 12]) for k in range(0, 120, 12))

    model = toxicity.fit([(text(6 if i % 2 else 1), i % 2) for i in range(120)])
    found = model.toxicity([text(6) for _ in range(20)] + [text(1) for _ in range(20)])
    assert [score >= 0.5 for score in found] == [True] * 20 + [False] * 20


@pytest.mark.parametrize("label, least, score", [
    ("quality", 0.99, line_quality.score_quality),
    # Some texts of these tables are labelled toxic without any word that tells.
    ("toxic", 0.93, lambda docs, labels: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))),
])
def test_held_out_accuracy(spark, data_dir, label, least, score):
    docs, labels = (read_corpus(spark, f"{data_dir}/sf0.1", name) for name in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").filter(held_out()).select("score", label).collect()
    assert np.mean([(r.score >= 0.5) == (r[label] == 1) for r in rows]) > least


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    trained = [i for i in (1, 2, 3, 4, 9) if crc32(str(i).encode()) % 3 != 1]
    rows = [(i, i % 2, 1 - i % 2) for i in (1, 2, 3, 4, 9)] + [(5, 1, None), (5, 0, 1), (None, 1, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert len(labelled_sample(odd_docs, labels, "quality", 10)) == len(trained)
    for docs, n in ((odd_docs, 8), (no_docs, 0)):
        for score in (line_quality.score_quality(docs, labels), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))):
            rows = score.collect()
            assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
    model = toxicity.fit([])
    assert toxicity.keep_clean(odd_docs, model).count() == 8
