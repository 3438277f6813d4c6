"""Text quality from a conditional random field over lines.

A linear chain labels every line good or bad from its own features and those of the
lines beside it.  Its forward-backward marginals, weighted by line length, add up to
the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import held_out, labelled_sample, read_corpus, scores

#: Labelled documents of either class that the model is fitted on.
TRAINING_DOCS = 1000

_KINDS = (b"#*$%&|<>~^=+_\\/{}[]@", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-")
N_FEATURES = 3 * (len(_KINDS) + 5) + 1


def _line(line: str, seen: set[str]) -> list[float]:
    data, words = line.encode(), line.split()
    size = len(data) + 1
    repeated = line in seen
    seen.add(line)
    return [
        *((len(data) - len(data.translate(None, kind))) / size for kind in _KINDS),
        min(len(words), 50) / 50,
        min(size / (len(words) + 1), 20) / 20,
        1 - len(set(words)) / (len(words) + 1),
        float(repeated and bool(words)),
        float(not words),
    ]


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of its neighbours, and the lines' lengths plus one."""
    lines, seen = text.split("\n"), set()
    own = np.array([_line(line, seen) for line in lines])
    edge = np.zeros((1, own.shape[1]))
    around = [own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge]), np.ones((len(own), 1))]
    return np.concatenate(around, axis=1), np.array([len(line) + 1.0 for line in lines])


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), sizes.max(), *rows[0].shape[1:]))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out, np.arange(sizes.max()) < sizes[:, None]


@dataclass
class LineModel:
    """``weights`` turn a line's features into log odds of being good; ``moves[a, b]`` scores label b after a."""

    weights: np.ndarray
    moves: np.ndarray

    def messages(self, odds: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of padded chains (one per row)."""
        (a00, a01), (a10, a11) = self.moves
        forward, backward = odds.copy(), np.zeros_like(odds)
        for t in range(1, odds.shape[1]):
            before = forward[:, t - 1]
            forward[:, t] += np.logaddexp(before + a11, a01) - np.logaddexp(before + a10, a00)
            u = -t - 1
            after = odds[:, u + 1] + backward[:, u + 1]
            message = np.logaddexp(after + a11, a10) - np.logaddexp(after + a01, a00)
            backward[:, u] = np.where(there[:, u + 1], message, 0)
        return forward, backward

    def quality(self, texts: list[str]) -> list[float]:
        """Length-weighted share of good lines in each text, 0 to 1; an empty text is one empty line."""
        found = np.zeros(len(texts))
        made = [line_features(text) for text in texts]
        order = np.argsort([len(lengths) for _, lengths in made], kind="stable")
        for k in range(0, len(order), 64):  # chains of like length, so that little is padding
            part = order[k : k + 64]
            odds, there = _padded([made[i][0] @ self.weights for i in part])
            lengths, _ = _padded([made[i][1] for i in part])
            good = 1 / (1 + np.exp(-np.clip(sum(self.messages(odds, there)), -50, 50)))
            found[part] = (good * lengths).sum(axis=1) / lengths.sum(axis=1)
        return found.tolist()


def fit(sample: list[tuple[str, int]], rounds: int = 150, rate: float = 0.3) -> LineModel:
    """Maximum conditional likelihood, each line taking its document's label; a neutral model for an empty sample."""
    model = LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    if not sample:
        return model
    sample = sorted(sample, key=lambda row: row[0].count("\n"))
    groups = []
    for k in range(0, len(sample), 256):
        part = sample[k : k + 256]
        features, there = _padded([line_features(text)[0] for text, _ in part])
        # Documents count alike, however many lines they have.
        groups.append((features, there, np.array([y for _, y in part], float), there / there.sum(axis=1, keepdims=True)))
    state = [np.zeros((2, N_FEATURES)), np.zeros((2, 2, 2))]
    for step in range(1, rounds + 1):
        slope, moved = -1e-3 * model.weights, -1e-2 * model.moves
        for features, there, y, weight in groups:
            odds = features @ model.weights
            forward, backward = model.messages(odds, there)
            good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
            slope = slope + np.einsum("nt,ntf->f", (y[:, None] - good) * weight, features) / len(sample)
            if odds.shape[1] > 1:
                after = (odds + backward)[:, 1:]
                joint = np.stack([[model.moves[a, b] + a * forward[:, :-1] + b * after for b in (0, 1)] for a in (0, 1)])
                joint = np.exp(joint - joint.max(axis=(0, 1)))
                joint /= joint.sum(axis=(0, 1))
                true = np.stack([[(y == a) * (y == b) for b in (0, 1)] for a in (0, 1)])[..., None]
                moved = moved + ((true - joint) * weight[:, 1:] * there[:, 1:]).sum(axis=(2, 3)) / len(sample)
        for (mean, square), value, change in ((state[0], model.weights, slope), (state[1], model.moves, moved)):
            mean += 0.1 * (change - mean)
            square += 0.01 * (change**2 - square)
            value += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``, from a model fitted on ``labels (doc_id, quality)``."""
    return scores(docs, fit(labelled_sample(docs, labels, "quality", training_docs)).quality)


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it was kept from training."""
    scored = score_quality(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
