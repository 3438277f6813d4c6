"""Removing word sequences that occur elsewhere in the corpus, found with FM-indexes.

The pieces of text that may repeat (see :mod:`~mintscope.llm.repeats`) are spread over
shards.  Each shard is indexed by its Burrows-Wheeler transform, kept in a wavelet matrix:
one bit per word and level with running counts.  Documents' windows are then looked up
backwards, word by word, which narrows the range of suffixes that begin with what has been
read.  A window is a repeat if more than one suffix is left at its full length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import read_corpus
from mintscope.llm.repeats import WORDS, everything, find_spans, identified, remove_spans, repeated_pieces, spans_of_copies

LENGTH, RUN = 35, 8


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``codes`` in order of their first ``depth`` codes at least, by doubling."""
    rank, done = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while done < depth:
        following = np.zeros_like(rank)
        following[:-done] = rank[done:] + 1
        both = rank * (len(codes) + 2) + following
        order = np.argsort(both, kind="stable")
        changes = np.r_[0, both[order][1:] != both[order][:-1]]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changes)
        done *= 2
    return order


class FmIndex:
    """Backward search over ``codes``, small integers that end with a zero, for patterns of up to ``depth`` others."""

    def __init__(self, codes: np.ndarray, depth: int):
        row = codes[suffix_order(codes, depth) - 1]  # the code before each suffix
        self._levels = []
        for level in range(int(codes.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (row >> level & 1).astype(bool)
            padded = np.zeros((len(row) // 64 + 1) * 64, bool)
            padded[: len(row)] = ones
            bits = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
            zeros = len(row) - int(ones.sum())
            self._levels.append((level, bits, counts, zeros))
            row = np.r_[row[~ones], row[ones]]
        # From a place below the last level to the suffixes that begin with the code.
        all_codes = np.arange(int(codes.max(initial=0)) + 1)
        counts = np.bincount(codes, minlength=len(all_codes))
        self._first = np.cumsum(counts) - counts - self._place(all_codes, np.zeros_like(all_codes))

    def _place(self, code: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where the first ``i`` codes of the transform that equal ``code`` end, below the last level."""
        for level, bits, counts, zeros in self._levels:
            below = (np.uint64(1) << (i % 64).astype(np.uint64)) - np.uint64(1)
            ones = counts[i // 64] + np.bitwise_count(bits[i // 64] & below)
            i = np.where((code >> level & 1).astype(bool), zeros + ones, i - ones)
        return i

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after putting ``code`` before the patterns whose ranges are ``low`` to ``high``."""
        first = self._first[code]
        return first + self._place(code, low), first + self._place(code, high)


def repeated_windows(index: FmIndex, codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows of ``codes`` that begin at ``starts`` the index has more than once."""
    alive = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(codes))
    for step in range(length - 1, -1, -1):
        low, high = index.extend(codes[starts[alive] + step], low, high)
        stay = high - low > 1
        alive, low, high = alive[stay], low[stay], high[stay]
    found = np.zeros(len(starts), bool)
    found[alive] = True
    return found


def _search(length: int):
    def search(hashes: np.ndarray, before: np.ndarray, columns: dict[str, np.ndarray]) -> list[list[tuple[int, int]]]:
        sizes = np.diff(before)
        # A closing code of its own after each piece keeps windows inside.
        codes = np.insert(np.unique(hashes, return_inverse=True)[1] + 1, before[1:], 0)
        begin = before[:-1] + np.arange(len(sizes))
        single = np.flatnonzero(columns["copies"] == 1)  # other pieces repeat as a whole
        counts = sizes[single] - length + 1
        piece = np.repeat(single, counts)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeated_windows(FmIndex(codes, length), codes, begin[piece] + inside, length)
        spans: list[list[tuple[int, int]]] = [[] for _ in sizes]
        for k in np.flatnonzero(columns["copies"] > 1).tolist():
            spans[k] = [(0, int(sizes[k]))]
        for k, at in zip(piece[found].tolist(), inside[found].tolist(), strict=True):
            if spans[k] and spans[k][-1][1] >= at:
                spans[k][-1] = spans[k][-1][0], at + length
            else:
                spans[k].append((at, at + length))
        return spans

    return search


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, run: int = RUN) -> DataFrame:
    """``(doc_id, n_units, n_removed, n_spans, kept)`` per row of ``docs``.

    Every word is removed that lies in ``length`` consecutive words which also begin anywhere
    else, in the same text or another; all copies go.  ``kept`` has the other words in UTF-8,
    joined by single spaces.  A null text counts as empty.  Rows that repeat both id and text
    are copies of each other.
    """
    rows = identified(docs)
    pieces = repeated_pieces(rows, WORDS, length, run)
    found = find_spans(rows, pieces, WORDS, _search(length), alone=everything())
    return remove_spans(rows, spans_of_copies(pieces, found, F.lit(False)), WORDS)


def passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    left = remove_repeated_passages(read_corpus(spark, tables_dir))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
