"""Benchmark items that leaked into a corpus, also where they were edited.

A random walk turns a sequence of words into another one: at step j it writes the word
it stands on, and moves on if a random bit of that word and j says so.  Two sequences a
few edits apart soon walk in step again, so what they write differs in few places.
Sampling some of those places therefore gives equal keys with good chance.  Each window
of a text, as long as an item, is looked up by such keys, for several independent walks;
the edit distance of what is found is then computed exactly.

The first place sampled is the window's first word, so that most windows are dropped at
once.  Each walk starts at another word in the item's first half, the rarest first, so no
single edit hides an item and few windows of other texts have to be followed.

The items are handled in blocks of bounded size that are sent to all executors; documents
are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import id_and_text, read_corpus
from mintscope.llm.words import LETTERS, mix, text_blocks, word_hashes, word_spans

#: Edited words that an item's copy may have, as a share of its words.
MAX_EDITS = 0.2
WALKS, SAMPLES = 12, 4
#: Shorter items are looked up as they are, without edits.
LEAST_WORDS = 8
BLOCK_CHARS = 16_000_000


def _hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_blocks(texts):
        starts, ends, before = word_spans(data, offsets, LETTERS[1])
        yield row, word_hashes(data, starts, ends, LETTERS[0]), before


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest words to insert, delete or replace to turn ``item`` into some part of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for word in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def _run_keys(words: np.ndarray, n: int) -> np.ndarray:
    """A key for every ``n`` consecutive words."""
    last = len(words) - n + 1
    keys = np.zeros(max(last, 0), np.uint64)
    for k in range(n if last > 0 else 0):
        keys = mix((keys ^ words[k : k + last]) + np.uint64(k + 1))
    return keys


class LeakFinder:
    """Finds the ``items``, whose texts it gets, in other texts."""

    def __init__(self, items: list[str], walks: int = WALKS, max_edits: float = MAX_EDITS):
        self._items = [h[a:b] for _, h, before in _hashes(pa.array(items, pa.string())) for a, b in zip(before[:-1], before[1:], strict=True)]
        self._max_edits = max_edits
        sizes = np.array([len(item) for item in self._items])
        self._short = {}
        for n in range(1, LEAST_WORDS):
            own = np.flatnonzero(sizes == n)
            if len(own):
                self._short[n] = own, np.array([_run_keys(self._items[i], n)[0] for i in own.tolist()])
        rng = np.random.default_rng(7)
        words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self._items]), return_counts=True)
        self._walks = []
        low = LEAST_WORDS
        while low <= sizes.max(initial=0):  # items of like length share their places
            own = np.flatnonzero((sizes >= low) & (sizes < 1.5 * low))
            half = low // 2
            rarest = {i: np.argsort(counts[np.searchsorted(words, self._items[i][:half])], kind="stable") for i in own.tolist()}
            for walk in range(walks if len(own) else 0):
                skips = np.array([rarest[i][walk % half] for i in own.tolist()])
                places = [0, *np.sort(rng.choice(np.arange(1, int(1.7 * half) + 1), SAMPLES - 1, replace=False)).tolist()]
                salt = np.uint64(rng.integers(1 << 63))
                keys = [self._keys(self._items[i], skip[None], places, salt) for i, skip in zip(own, skips, strict=True)]
                self._walks.append((places, salt, own, skips, np.concatenate(keys, axis=1)))
            low = int(np.ceil(1.5 * low))
        self._tables = [[np.unique(k) for k in keys] for *_, keys in self._walks]
        self._first = []
        for tables in self._tables:
            there = np.zeros(1 << 16, bool)
            there[tables[0] & np.uint64(0xFFFF)] = True
            self._first.append(there)

    @staticmethod
    def _keys(words: np.ndarray, at: np.ndarray, places: list[int], salt: np.uint64, tables: list[np.ndarray] | None = None) -> np.ndarray:
        """Keys after each sampled place of the walks that start at ``at``; with ``tables``, only the last, of walks still in them."""
        key, alive, found = np.zeros(len(at), np.uint64), np.arange(len(at)), []
        position, coins = at.copy(), mix(words + salt)
        for k, place in enumerate(places):
            for step in range(places[k - 1] if k else 0, place):
                moves = (coins[position] >> np.uint64(step % 64)) & np.uint64(1)
                position = np.minimum(position + moves.astype(position.dtype), len(words) - 1)
                if step % 64 == 63:
                    coins = mix(coins)
            key = mix((key ^ words[position]) + np.uint64(k + 1))
            if tables is None:
                found.append(key.copy())
            else:
                near = np.searchsorted(tables[k], key)
                stay = tables[k][np.minimum(near, len(tables[k]) - 1)] == key
                key, position, alive = key[stay], position[stay], alive[stay]
        return np.array(found) if tables is None else np.stack([key, at[alive].astype(np.uint64)])

    def _find_short(self, words: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, item, word)`` of the first exact copy of each short item in each text."""
        for n, (own, keys) in self._short.items():
            runs = _run_keys(words, n)
            starts = np.flatnonzero(np.isin(runs, keys))
            rows = np.searchsorted(before, starts, side="right") - 1
            inside = starts + n <= before[rows + 1]
            starts, rows = starts[inside], rows[inside]
            _, first = np.unique(np.stack([rows.astype(np.uint64), runs[starts]]), axis=1, return_index=True)
            for row, start in zip(rows[first].tolist(), starts[first].tolist(), strict=True):
                for i in own[keys == runs[start]].tolist():
                    yield row, i, int(start - before[row])

    def find(self, texts: pa.Array, short: bool = True) -> list[tuple[int, int, int, int]]:
        """``(row, item, edits, word)`` for each item in each text: where its closest copy is, counted in words.

        Items of fewer than ``LEAST_WORDS`` words are found by exact copies, or not at all without ``short``.
        """
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for first_row, words, before in _hashes(texts):
            if not len(words):
                continue
            if short:
                best |= {(first_row + row, i): (0, word) for row, i, word in self._find_short(words, before)}
            tried = set()
            code = mix(words + np.uint64(1)) & np.uint64(0xFFFF)  # the key of place 0
            for (places, salt, own, skips, keys), tables, there in zip(self._walks, self._tables, self._first, strict=True):
                hits, starts = self._keys(words, np.flatnonzero(there[code]), places, salt, tables)
                for key, start in zip(hits, starts.tolist(), strict=True):
                    row = int(np.searchsorted(before, start, side="right")) - 1
                    for k in np.flatnonzero(keys[-1] == key).tolist():
                        tried.add((row, int(own[k]), int(start) - int(skips[k])))
            for row, i, start in sorted(tried):
                item, most = self._items[i], int(self._max_edits * len(self._items[i]))
                old = best.get((first_row + row, i), (most + 1, 0))
                if old[0] == 0:
                    continue
                low, high = max(before[row], start - most), min(before[row + 1], start + len(item) + most)
                same = start >= before[row] and np.array_equal(words[start : start + len(item)], item) and start + len(item) <= before[row + 1]
                found = 0 if same else edits(item, words[low:high])
                if found < old[0]:
                    best[first_row + row, i] = found, int(max(start, before[row]) - before[row])
        return [(row, i, *value) for (row, i), value in sorted(best.items())]


def _finders(items: DataFrame) -> Iterator[tuple[list[int], LeakFinder]]:
    """Item ids and finder of each block of ``items``, of some ``BLOCK_CHARS`` characters."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield [row.item_id for row in part], LeakFinder([row.text for row in part])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits, word)`` for each document and benchmark item found in it.

    ``edits`` counts changed words, at most ``MAX_EDITS`` of the item's, and ``word`` says where
    the copy begins.  Case, punctuation and white space don't matter.  Items of fewer than
    ``LEAST_WORDS`` words are found where all their words stand unedited; empty ones never.
    Repeated rows are reported each.
    """
    rows = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = ["doc_id", "item_id", "edits", "word"]
    found = None
    for ids, finder in _finders(items):

        def run(batches: Iterator[pa.RecordBatch], ids=ids, finder=finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = finder.find(batch.column("text"))
                doc_ids = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                rest = [[ids[h[1]] for h in hits], [h[2] for h in hits], [h[3] for h in hits]]
                yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(x, pa.int64()) for x in rest)], names=names)

        part = rows.mapInArrow(run, "doc_id long, item_id long, edits long, word long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows in whose text an item is found.

    Items of fewer than ``LEAST_WORDS`` words don't count, since clean texts use such phrases too.
    """
    for _, finder in _finders(items):

        def run(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in finder.find(batch.column("text").fill_null(""), short=False)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
