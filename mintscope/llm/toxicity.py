"""Toxicity from a support vector machine with a subsequence string kernel.

The kernel of two strings adds up their common subsequences of four characters, each
discounted by how far it is spread.  An insult is therefore still close to itself when
characters are inserted, left out or spelled with gaps.  The machine sees a string through
its kernel with a few dozen landmarks (the Nyström approximation), chosen from the
character sequences that tell the labelled classes apart.

Abuse can be one plain sentence in a long text, or words that say little once but come again and
again.  Two machines therefore judge a text, by its most telling sentence and by the average of
its words, and a logistic curve weighs their outputs.

The kernel of a sentence or text is a sum over its words, so an output is a sum of word scores:
each distinct word is scored once and remembered.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import held_out, labelled_sample, read_corpus, scores

#: Labelled documents of either class that the model is fitted on.
TRAINING_DOCS = 1000
LANDMARKS = 40
#: Standard errors between the classes' mean use of a landmark, at least.
TELLING = 3
DEPTH, DECAY, POWER = 4, 0.6, 3
#: Longer words are read in overlapping pieces of this length.
PIECE = 24
#: Groups of like texts, within which the classes are compared.
GROUPS = 8
#: Stands before each word, so that a landmark can be a word's beginning.
START = "\1"
#: Words added to a text's length, so that a few words don't make a high average.
FEW = 20
REMEMBERED = 500_000

_SENTENCE = re.compile(r"[.!?\n]+")
_SPELLED = re.compile(r"(?<!\S)\S(?:[ \t]\S){3,}(?!\S)")
# Marks between words part them; marks inside a word only disguise it.
_MARKS = str.maketrans(dict.fromkeys(",;:|\"()", " ") | dict.fromkeys("*#$%&-_'~^+=/\\<>@"))


def sentences(text: str) -> list[set[str]]:
    """Distinct words of each sentence in lower case; letters spelled out with spaces are one word."""
    text = _SPELLED.sub(lambda m: m[0].replace(" ", "").replace("\t", ""), text.lower().translate(_MARKS))
    return [words for part in _SENTENCE.split(text) if (words := set(part.split()))]


def _codes(words: list[str]) -> np.ndarray:
    flat = "".join([word.ljust(PIECE, "\0") for word in words])
    return np.frombuffer(flat.encode("utf-32-le"), "<u4").reshape(-1, PIECE)


def _letters(codes: np.ndarray) -> np.ndarray:
    bits = np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def subsequence_kernel(codes: np.ndarray, landmark: str) -> np.ndarray:
    """Discounted common subsequences of ``DEPTH`` characters of each row of ``codes`` with ``landmark``.

    Rows are padded with zeros and sorted from the longest to the shortest.
    """
    size = len(landmark)
    total = np.zeros(len(codes), np.float32)
    # begun[i][j]: subsequences of i characters shared with the landmark's first j, discounted to here.
    begun = np.zeros((DEPTH, size + 1, len(codes)), np.float32)
    begun[0] = 1
    for column, n in zip(np.ascontiguousarray(codes.T), np.count_nonzero(codes, axis=0).tolist(), strict=True):
        if not n:
            break
        same = [np.where(column[:n] == ord(c), np.float32(DECAY**2), np.float32(0)) for c in landmark]
        for j in range(DEPTH - 1, size):
            total[:n] += same[j] * begun[DEPTH - 1, j, :n]
        for i in range(DEPTH - 1, 0, -1):
            run = np.zeros(n, np.float32)
            for j in range(i - 1, size):
                run *= np.float32(DECAY)
                run += same[j] * begun[i - 1, j, :n]
                begun[i, j + 1, :n] *= np.float32(DECAY)
                begun[i, j + 1, :n] += run
    return total


@dataclass
class ToxicityModel:
    """``weights`` of the landmarks in a word's two scores, for its sentence and for its text.

    ``slopes`` and ``shift`` make the logistic curve from the two outputs to a probability.
    """

    landmarks: list[str]
    weights: np.ndarray
    slopes: np.ndarray = field(default_factory=lambda: np.zeros(2))
    shift: float = 0.0
    in_sentence: dict[str, float] = field(default_factory=dict)
    in_text: dict[str, float] = field(default_factory=dict)

    def features(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark, relative to the landmark's own, to the power ``POWER``.

        A power of a kernel is a kernel too; it quietens words that share little.
        """
        pieces, owner = [], []
        for i, word in enumerate(words):
            word = word if word.startswith(START) else START + word
            for k in range(0, max(1, len(word) - PIECE // 2), PIECE // 2) if len(word) > PIECE else (0,):
                pieces.append(word[k : k + PIECE])
                owner.append(i)
        longest = np.argsort([-len(piece) for piece in pieces], kind="stable")
        codes, owner = _codes(pieces)[longest], np.array(owner, dtype=int)[longest]
        letters, out = _letters(codes), np.zeros((len(words), len(self.landmarks)), np.float32)
        for j, landmark in enumerate(self.landmarks):
            own = _codes([landmark])
            least = DEPTH - (len(landmark) - len(set(landmark)))
            some = np.flatnonzero(np.bitwise_count(letters & _letters(own)[0]) >= least)  # else the kernel is zero
            if len(some):
                value = subsequence_kernel(codes[some], landmark) / subsequence_kernel(own, landmark)
                np.maximum.at(out[:, j], owner[some], value**POWER)
        return out

    def word_scores(self, words: set[str]) -> None:
        """Score and remember the words not met before."""
        new = [word for word in words if word not in self.in_text]
        if len(self.in_text) + len(new) > REMEMBERED:
            self.in_sentence.clear()
            self.in_text.clear()
            new = list(words)
        for k in range(0, len(new), 20_000):
            part = new[k : k + 20_000]
            found = self.features(part) @ self.weights
            self.in_sentence.update(zip(part, found[:, 0].tolist(), strict=True))
            self.in_text.update(zip(part, found[:, 1].tolist(), strict=True))

    def outputs(self, texts: list[str]) -> np.ndarray:
        """The highest sentence output and the average word output of each text; zeros for a text without words."""
        split = [sentences(text) for text in texts]
        self.word_scores({word for text in split for words in text for word in words})
        one, other = self.in_sentence.__getitem__, self.in_text.__getitem__
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(split):
            if text:
                out[i] = max(sum(map(one, words)) for words in text), sum(sum(map(other, words)) for words in text) / (FEW + sum(map(len, text)))
        return out

    def toxicity(self, texts: list[str]) -> list[float]:
        """Probability that each text is toxic."""
        return _curve(self.outputs(texts) @ self.slopes + self.shift).tolist()


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _grams(word: str) -> set[str]:
    word = START + word
    return {word[i : i + n] for n in (5, 6) for i in range(len(word) - n + 1)}


def like_texts(texts: list[np.ndarray], groups: int = GROUPS, common: int = 300) -> np.ndarray:
    """A group for each text, given its words as numbers; texts that share their commonest words, as those of one language do, are together."""
    often = np.bincount(np.concatenate(texts))
    column = np.full(len(often), common)
    top = np.argsort(-often, kind="stable")[:common]
    column[top] = np.arange(len(top))
    x = np.sqrt([np.bincount(column[text], minlength=common + 1)[:common] for text in texts])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    centres = x.mean(axis=0, keepdims=True)
    while len(centres) < groups:  # the text least like the centres so far is the next one
        centres = np.r_[centres, x[[np.argmin((x @ centres.T).max(axis=1))]]]
    for _ in range(10):
        group = np.argmax(x @ centres.T, axis=1)
        centres = np.stack([x[group == g].sum(axis=0) for g in range(groups)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return group


def _copies(texts: list[np.ndarray], words: int, sample: int = 20) -> np.ndarray:
    """Which texts share half of a random sample of their different words with an earlier one."""
    order = np.random.default_rng(0).permutation(words)
    seen: dict[int, list[int]] = {}
    copy = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        own = np.unique(order[text])[:sample].tolist()
        shared = Counter(other for word in own for other in seen.get(word, ()))
        copy[i] = 2 * max(shared.values(), default=0) > len(own)
        if not copy[i]:
            for word in own:
                seen.setdefault(word, []).append(i)
    return copy


def choose_landmarks(texts: list[list[set[str]]], toxic: np.ndarray, most: int = LANDMARKS) -> list[str]:
    """Character sequences that toxic texts use more often, given the words of each text's sentences.

    A sequence counts by its share of each text's words, not by being there at all: in long texts
    nearly every sequence turns up once.  Toxic texts are compared with clean ones like them, or a
    language with more abuse would itself look telling.  The most telling sequences come first, longer
    ones before shorter, which resemble more harmless words; one whose words mostly hold an earlier
    one is left out.
    """
    words = sorted({word for text in texts for part in text for word in part})
    place = {word: i for i, word in enumerate(words)}
    number: dict[str, int] = {}
    own = [np.array([number.setdefault(gram, len(number)) for gram in sorted(_grams(word))], np.int64) for word in words]
    if not number or toxic.all() or not toxic.any():
        return []
    held = [np.array([place[word] for part in text for word in part], np.int64) for text in texts]
    group, side = like_texts(held), toxic.astype(int)
    total, squares = np.zeros((2, GROUPS, 2, len(number)))
    used = np.bincount(np.concatenate([h for h, t in zip(held, toxic, strict=True) if t]), minlength=len(words))
    # Copies of one text are no further evidence.
    group[_copies(held, len(words))] = GROUPS
    for here, g, t in zip(held, group, side, strict=True):
        if len(here) and g < GROUPS:
            # The root keeps single texts full of one word from deciding.
            share = np.bincount(np.concatenate([own[i] for i in here]), minlength=len(number)) / (FEW + len(here))
            total[g, t] += np.sqrt(share)
            squares[g, t] += share
    more, spread, shares = np.zeros(len(number)), np.full(len(number), 1e-12), np.zeros((2, len(number)))
    for g in range(GROUPS):
        size = np.bincount(side[group == g], minlength=2)[:, None]
        if size.all():
            mean, part = total[g] / size, size.prod() / size.sum()
            more += part * (mean[1] - mean[0])
            # Squares about zero, not the mean: a sequence of one text alone tells nothing.
            spread += part**2 * (squares[g] / size**2).sum(axis=0)
            shares += part * squares[g] / size
    # With about the same share in both classes, a sequence only adds up chance over long texts.
    telling = np.where(shares[1] >= 2 * shares[0], more / np.sqrt(spread), 0)
    names = list(number)
    size = np.array([len(name.lstrip(START)) for name in names])
    # Of equals, the one without START: it is also found inside longer words.
    best = sorted(np.flatnonzero(telling >= TELLING).tolist(), key=lambda g: (-telling[g] * size[g] ** 0.5, START in names[g], names[g]))
    holders: dict[int, list[int]] = {gram: [] for gram in best}
    for i in np.flatnonzero(used).tolist():
        for gram in own[i].tolist():
            if gram in holders:
                holders[gram].append(i)
    chosen, new = [], used.copy()
    for gram in best:
        mine = holders[gram]
        if len(chosen) < most and 2 * new[mine].sum() > used[mine].sum():
            chosen.append(names[gram])
            new[mine] = 0
    return chosen


def _machine(rows: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray, rounds: int) -> np.ndarray:
    """Weights by hinge loss on ``rows`` of each text; a toxic text counts by its most telling row, found anew as the machine learns."""
    clean = np.concatenate([r for r, t in zip(rows, toxic, strict=True) if not t])
    found = [r for r, t in zip(rows, toxic, strict=True) if t]
    side = np.repeat([1.0, -1.0], [len(found), len(clean)])
    share = np.repeat([0.5 / len(found), 0.5 / len(clean)], [len(found), len(clean)])
    for step in range(rounds):
        if step % 300 == 0:
            x = np.concatenate([np.stack([r[np.argmax(r @ weights)] for r in found]), clean])
            if not step:  # the given ones only served to find the first telling rows
                weights, bias = 0 * weights, 0.0
        wrong = (side * (x @ weights + bias) < 1) * side * share
        rate = 4 / (1 + 0.01 * step)
        weights = weights + rate * (wrong @ x - 1e-3 * weights)
        bias += rate * wrong.sum()
    return weights


def fit(sample: list[tuple[str, int]], rounds: int = 1500) -> ToxicityModel:
    """A model of labelled texts.  A sample with one class only gives a model that finds nothing toxic."""
    toxic = np.array([label == 1 for _, label in sample], bool)
    split = [sentences(text) for text, _ in sample]
    landmarks = choose_landmarks(split, toxic)
    model = ToxicityModel(landmarks, np.zeros((len(landmarks), 2)), shift=-5.0)
    if not landmarks:
        return model
    words = sorted({word for text in split for part in text for word in part})
    place = {w: i for i, w in enumerate(words)}
    value = np.concatenate([model.features(words[k : k + 20_000]) for k in range(0, len(words), 20_000)])
    none = np.zeros((1, len(landmarks)))
    by_sentence = [np.array([value[[place[w] for w in part]].sum(axis=0) for part in text]) if text else none for text in split]
    by_text = [r.sum(axis=0, keepdims=True) / (FEW + sum(map(len, text))) for r, text in zip(by_sentence, split, strict=True)]
    # Nyström: in this basis, inner products approximate the kernel.
    gram = model.features(landmarks)
    size, basis = np.linalg.eigh((gram + gram.T) / 2)
    basis = basis / np.sqrt(np.maximum(size, 1e-3))
    start = basis.T @ gram @ np.ones(len(landmarks))
    for k, rows in enumerate((by_sentence, by_text)):
        rows = [r @ basis for r in rows]
        scale = np.mean([np.linalg.norm(r, axis=1).max() for r, t in zip(rows, toxic, strict=True) if t])
        model.weights[:, k] = basis @ _machine([r / scale for r in rows], toxic, start, rounds) / scale
    outputs = np.array([[(r @ model.weights[:, 0]).max(), (t @ model.weights[:, 1])[0]] for r, t in zip(by_sentence, by_text, strict=True)])
    x, curve = np.c_[outputs, np.ones(len(outputs))], np.zeros(3)
    for _ in range(30):  # Newton's steps of a logistic regression
        p = _curve(x @ curve)
        curve += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(3), x.T @ (toxic - p) - 1e-2 * curve)
    model.slopes, model.shift = curve[:2], float(curve[2])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """A model fitted on ``labels (doc_id, toxic)`` of ``docs``."""
    return fit(labelled_sample(docs, labels, "toxic", training_docs))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``."""
    return scores(docs, model.toxicity)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                yield part.take(np.flatnonzero(np.array(model.toxicity(texts)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was kept from training."""
    docs = read_corpus(spark, tables_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, read_corpus(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
