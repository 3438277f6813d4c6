"""Removing byte strings that occurred before, found by sorting suffixes.

The pieces of text that may repeat (see :mod:`~mintscope.llm.repeats`) are spread over
shards, and each shard's suffixes are sorted by induction.  Only the suffixes at which a
descent turns into a rise are sorted on their own; every other suffix takes its place from
the one that follows it, when the buckets of first bytes are emptied in order.  The buckets
are queues that move to disk when they grow, so a shard may be far larger than memory
would hold with its queues.

In suffix order, equal strings are neighbours; all but the earliest of them are removed.
"""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import read_corpus
from mintscope.llm.repeats import BYTES, find_spans, identified, remove_spans, repeated_pieces, spans_of_copies
from mintscope.llm.substrings import suffix_order
from mintscope.llm.words import mix, powers

LENGTH, RUN = 100, 24
#: Queued suffixes that are held in memory, before the rest goes to disk.
QUEUED = 4_000_000


class BucketQueue:
    """First-in, first-out queues of suffix positions, one for each first byte."""

    def __init__(self, buckets: int, most: int = QUEUED):
        self._held: list[list[np.ndarray]] = [[] for _ in range(buckets)]
        self._stored: list[list[tuple[int, int]]] = [[] for _ in range(buckets)]
        self._size, self._most, self._file = 0, most, None

    def push(self, first: np.ndarray, positions: np.ndarray) -> None:
        """Append ``positions``, each to the queue of its ``first`` byte, in their order."""
        if not len(first):
            return
        order = np.argsort(first, kind="stable")
        first, positions = first[order], positions[order]
        cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        for a, b in zip(cuts, [*cuts[1:], len(first)], strict=True):
            self._held[first[a]].append(positions[a:b])
        self._size += len(positions)
        if self._size > self._most:
            self._store()

    def _store(self) -> None:
        if self._file is None:
            self._file = tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for held, stored in zip(self._held, self._stored, strict=True):
            if held:
                stored.append((self._file.tell(), sum(map(len, held))))
                for positions in held:
                    self._file.write(positions.astype(np.int64).tobytes())
                held.clear()
        self._size = 0

    def pop(self, bucket: int) -> np.ndarray:
        """All positions of one queue, which is empty afterwards."""
        parts = []
        for at, n in self._stored[bucket]:
            self._file.seek(at)
            parts.append(np.frombuffer(self._file.read(8 * n), np.int64))
        parts += self._held[bucket]
        self._size -= sum(map(len, self._held[bucket]))
        self._held[bucket], self._stored[bucket] = [], []
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _induce(text: np.ndarray, rising: np.ndarray, turns: np.ndarray, buckets: int) -> np.ndarray:
    """All suffixes in order, given the ``turns`` (suffixes that start a rise after a descent) in order."""
    seeds, queue = BucketQueue(buckets), BucketQueue(buckets)
    seeds.push(text[turns], turns)
    falling: list[np.ndarray] = []
    for c in range(buckets):
        mine, new = [], queue.pop(c)
        while len(new):
            mine.append(new)
            before = new[new > 0] - 1
            before = before[~rising[before]]
            same = text[before] == c
            queue.push(text[before[~same]], before[~same])
            new = before[same]
        falling.append(np.concatenate([np.zeros(0, np.int64), *mine]))
        seed = seeds.pop(c)
        before = seed[seed > 0] - 1
        queue.push(text[before], before)
    order = []
    for c in range(buckets - 1, -1, -1):
        mine, new = [], queue.pop(c)
        while len(new):
            mine.append(new)
            before = new[new > 0] - 1
            before = before[rising[before]]
            same = text[before] == c
            queue.push(text[before[~same]], before[~same])
            new = before[same]
        last = falling[c][::-1]
        before = last[last > 0] - 1
        before = before[rising[before]]
        queue.push(text[before], before)
        order += [*mine, last]
    seeds.close()
    queue.close()
    return np.concatenate([*order, [len(text) - 1]])[::-1]


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the suffixes of ``text`` in order of their first ``depth`` codes at least.

    ``text`` has small non-negative codes and ends with its only zero.
    """
    step = np.sign(np.diff(text.astype(np.int16)))
    place = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    place = np.minimum.accumulate(place[::-1])[::-1]  # equal codes rise or fall as what follows them
    rising = np.r_[step[place] > 0, True]
    turns = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(turns):
        return np.arange(len(text))[::-1]
    buckets = int(text.max()) + 1
    # One pass with the turns in any order sorts them as far as the next turn.
    rough = _induce(text, rising, turns, buckets)
    turning = np.zeros(len(text), bool)
    turning[turns] = True
    rough = rough[turning[rough]]
    ends = np.r_[turns[1:] + 1, len(text)]
    up, down = powers(len(text) + 1)
    total = np.r_[np.uint64(0), np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], dtype=np.uint64)]
    content = mix((total[ends] - total[turns]) * down[turns] + (ends - turns).astype(np.uint64))
    number = np.zeros(len(text), np.int64)
    number[turns] = np.arange(len(turns))
    content = content[number[rough]]
    names = np.zeros(len(turns), np.int64)
    names[number[rough]] = np.cumsum(np.r_[False, content[1:] != content[:-1]])
    # The text of these names is a third as long; a name stands for two codes or more.
    return _induce(text, rising, turns[suffix_order(names, depth // 2 + 1)], buckets)


def _search(length: int):
    def search(hashes: np.ndarray, before: np.ndarray, columns: dict[str, np.ndarray]) -> list[list[tuple[int, int]]]:
        sizes = np.diff(before)
        codes = np.unique(hashes, return_inverse=True)[1].astype(np.int16) + 2
        text = np.append(np.insert(codes, before[1:], 1), np.int16(0))
        begin = before[:-1] + np.arange(len(sizes))
        piece = np.repeat(np.arange(len(sizes)), sizes + 1)
        inside = np.arange(len(piece)) - begin[piece]
        order = sort_suffixes(text, length)
        order = order[order < len(piece)]
        order = order[inside[order] + length <= sizes[piece[order]]]
        # Eight codes at a time, compared with those of the next suffix in order.
        eight = np.zeros(len(text), np.uint64)
        for k in range(8):
            eight[: len(text) - k] |= (text[k:] & 0xFF).astype(np.uint64) << np.uint64(8 * k)
        same = np.ones(max(0, len(order) - 1), bool)
        for k in [*range(0, length - 8, 8), length - 8]:
            part = eight[order + k]
            same &= part[1:] == part[:-1]
        spans: list[list[tuple[int, int]]] = [[] for _ in sizes]
        if not len(order):
            return spans
        doc, start = columns["doc"][piece[order]], columns["start"][piece[order]] + inside[order]
        by_place = np.lexsort((start, doc))
        rank = np.empty(len(order), np.int64)
        doc, start = doc[by_place], start[by_place]
        rank[by_place] = np.cumsum(np.r_[False, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])])
        groups = np.flatnonzero(np.r_[True, ~same])
        earliest = np.repeat(np.minimum.reduceat(rank, groups), np.diff(np.r_[groups, len(order)]))
        for at in np.sort(order[rank != earliest]).tolist():
            own, i = spans[piece[at]], int(inside[at])
            if own and own[-1][1] >= i:
                own[-1] = own[-1][0], i + length
            else:
                own.append((i, i + length))
        return spans

    return search


def remove_earlier_strings(docs: DataFrame, length: int = LENGTH, run: int = RUN) -> DataFrame:
    """``(doc_id, n_units, n_removed, n_spans, kept)`` per row of ``docs``; units are UTF-8 bytes.

    Every byte is removed that lies in ``length`` bytes which also begin earlier: in a text with
    a smaller ``doc_id``, or before in the same one.  A null id is the smallest; rows that share
    an id count as one text, so none of them is earlier at the same place.  A null text counts
    as empty.  ``kept`` has the bytes that stay, which may cut a character in two.
    """
    rows = identified(docs)
    pieces = repeated_pieces(rows, BYTES, length, run)
    found = find_spans(rows, pieces, BYTES, _search(length), alone=F.array())
    later = (F.col("doc") != F.col("first_doc")) | (F.col("start") != F.col("first_start"))
    return remove_spans(rows, spans_of_copies(pieces, found, later), BYTES)


def strings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    left = remove_earlier_strings(read_corpus(spark, tables_dir))
    return left.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
