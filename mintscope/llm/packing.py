"""Packing documents into fixed-length training sequences.

Documents are cut into full windows; what is left of each is a remainder
shorter than a window.  Remainders are packed in blocks of some million tokens:

1. list shallow combinations of two or three lengths that fill a window exactly;
2. find non-negative repeat counts for them whose lengths come closest, in least
   squares, to the histogram of remainders;
3. round the counts and take those combinations;
4. pack what is left greedily, longest first, cutting a piece where a gap remains.

So only the last sequence of a block can be short.  A block is packed where it was
tokenized: nothing is shuffled, and memory is bounded by the block.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import id_and_text, read_corpus
from mintscope.llm.encoding import word_encoder

BLOCK_TOKENS = 4_000_000
COMMON_LENGTHS = 64

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to a window, all of them in ``histogram``.

    ``histogram[n]`` counts remainders of length n and has one entry per length below
    the window.  Pairs are complete; triples have one of the most common lengths.
    """
    window = len(histogram)
    there = np.flatnonzero(histogram)
    pairs = there[(2 * there <= window) & (histogram[(window - there) % window] > 0)]
    found = [np.stack([np.zeros_like(pairs), pairs, window - pairs], axis=1)]
    for a in there[np.argsort(-histogram[there], kind="stable")][:COMMON_LENGTHS]:
        b = there[there <= (window - a) // 2]
        b = b[histogram[np.maximum(window - a - b, 0)] > 0]
        found.append(np.stack([np.full_like(b, a), b, window - a - b], axis=1))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def repeat_counts(shapes: np.ndarray, histogram: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Non-negative least squares: how often to use each combination, as real numbers.

    All coefficients are non-negative, so multiplicative updates keep the signs right.
    """
    used = shapes > 0
    wanted = (histogram[shapes] * used).sum(axis=1)
    x = np.ones(len(shapes))
    for _ in range(rounds):
        got = np.bincount(shapes.ravel(), (x[:, None] * used).ravel(), len(histogram))
        x *= wanted / np.maximum((got[shapes] * used).sum(axis=1), 1e-9)
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(item, first, length)`` that hold every item of ``lengths`` (each below ``window``)."""
    items: dict[int, list[int]] = {}
    for i in np.argsort(lengths, kind="stable").tolist():
        if lengths[i]:
            items.setdefault(int(lengths[i]), []).append(i)
    sequences = []
    histogram = np.bincount(lengths, minlength=window)
    histogram[0] = 0
    shapes = combinations(histogram)
    counts = np.rint(repeat_counts(shapes, histogram)).astype(int) if len(shapes) else []
    for k in np.flatnonzero(counts).tolist():
        parts = [n for n in shapes[k].tolist() if n]
        for _ in range(int(counts[k])):
            if any(len(items.get(n, ())) < parts.count(n) for n in parts):
                break
            sequences.append([(items[n].pop(), 0, n) for n in parts])
    left = sorted((n, i, 0) for n, own in items.items() for i in own)  # length, item, first
    while left:
        room, sequence = window, []
        while room and left:
            k = bisect_right(left, (room, len(lengths), 0)) - 1
            if k >= 0:
                n, i, first = left.pop(k)
                sequence.append((i, first, n))
            else:  # nothing fits: cut the shortest piece
                n, i, first = left.pop(0)
                sequence.append((i, first, room))
                rest = (n - room, i, first + room)
                left.insert(bisect_right(left, rest), rest)
                n = room
            room -= n
        sequences.append(sequence)
    return sequences


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, spaced: bool = True
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``window`` tokens.

    ``tokenizer`` is a file of the tokenizers library that every executor can read;
    ``end_id`` closes each document, so an empty text is one token.  ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence, and
    ``ids`` are little-endian unsigned 32-bit integers.  Each id is in exactly one piece.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, spaced), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 32

        def rows(held: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces = []
            sizes = np.array([len(ids) // 4 for _, ids in held])
            full = sizes // window * window
            for i in np.flatnonzero(full).tolist():
                for start in range(0, int(full[i]), window):
                    pieces.append((i, start, window, sequence, 0))
                    sequence += 1
            for parts in pack_lengths(sizes - full, window):
                offset = 0
                for i, first, length in parts:
                    pieces.append((i, int(full[i]) + first, length, sequence, offset))
                    offset += length
                sequence += 1
            for k in range(0, len(pieces), 4096):
                part = pieces[k : k + 4096]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([held[i][0] for i, *_ in part], pa.int64()),
                        pa.array([p[1] for p in part], pa.int64()),
                        pa.array([p[2] for p in part], pa.int64()),
                        pa.array([int(sizes[p[0]]) for p in part], pa.int64()),
                        pa.array([p[3] for p in part], pa.int64()),
                        pa.array([p[4] for p in part], pa.int64()),
                        pa.array([held[i][1][4 * a : 4 * (a + n)] for i, a, n, *_ in part], pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

        held, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                held.append((doc_id, encoder.encode(text.as_py()) + end))
                tokens += len(held[-1][1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from rows(held)
                    held, tokens = [], 0
        if held:
            yield from rows(held)

    rows_in = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows_in.mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """:func:`pack_documents` with the byte-level tokenizer of ``TOKENIZER_DIR``, ids as checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, packed into sequences of 2048 tokens."""
    return packed_pieces(read_corpus(spark, tables_dir))
