"""Near-duplicate documents by 64-bit similarity fingerprints.

Texts that share most of their word shingles get fingerprints that differ in few
bits.  To find all pairs within ``k`` bits, a fingerprint is cut into ``k // 2 + 1``
segments, so that two such fingerprints have a segment with at most one bit
between them.  Each segment is indexed as it is and once with each single bit
left out; equal keys then bring all candidates together, and the full distance is
checked.

Only distinct fingerprints are indexed, so copies cost nothing however many there
are.  Where very many different fingerprints share a key, they are not compared
pair by pair: leaving out every choice of ``k`` of the bits in which they vary
makes close ones equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import id_and_text, read_corpus
from mintscope.operators.components import connected_components
from mintscope.session import shared_dir

SEED = 42
#: Groups up to this size are compared pair by pair.
PAIRED = 64

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_COLUMN = np.arange(8, dtype=np.int64) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: bytes, width: int = 3) -> bytes:
    """Eight bytes whose bits are 1 where over half the hashes of ``text``'s shingles have a 1.

    A-Z count as lower case, words are runs of anything but ASCII white space, and a shingle
    is ``width`` words joined by spaces.  Shorter texts are one shingle; no words give zero.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return bytes(8)
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :], strict=False)] or [digest(joined, SEED)]
    columns = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8) + _COLUMN
    ones = np.einsum("cv,vb->cb", np.bincount(columns.ravel(), minlength=2048).reshape(8, 256), _BITS.astype(np.int64))
    return np.packbits(2 * ones.ravel() > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` per row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = b"".join([fingerprint(text.as_py(), width) for text in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.frombuffer(found, ">i8").astype(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    rows = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segment_keys(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, left-out bit (0: none) and position in ``values`` of every segment variant."""
    n = max_bits // 2 + 1
    edges = np.linspace(0, 64, n + 1).astype(int).tolist()
    keys, bits = [], []
    for s, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        inside = np.uint64(((1 << high) - 1) ^ ((1 << low) - 1))
        # If all other segments differ by two bits or more, an even limit leaves none for the last.
        loose = range(low, high) if s < n - 1 or max_bits % 2 else ()
        for bit in (0, *(1 << b for b in loose)):
            salt = np.uint64(xxhash.xxh64_intdigest(f"{s}:{bit}"))
            # Multiplying by an odd number and adding keep different segments apart.
            keys.append((values & inside & ~np.uint64(bit)) * np.uint64(0x9E3779B97F4A7C15) + salt)
            bits.append(np.full(len(values), bit, np.uint64))
    place = np.tile(np.arange(len(values)), len(keys))
    return np.concatenate(keys), np.concatenate(bits), place


def close_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of many distinct ``values``, the position of the first one that a chain of close values reaches."""
    label = np.arange(len(values))
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    varying = [1 << b for b in range(64) if varying >> b & 1]
    masks = [~np.uint64(sum(bits)) for bits in combinations(varying, min(max_bits, len(varying)))]
    while True:
        before = label.copy()
        for mask in masks:
            _, group = np.unique(values & mask, return_inverse=True)
            lowest = np.full(len(values), len(values))
            np.minimum.at(lowest, group, label)
            label = lowest[group]
        label = label[label]
        if (label == before).all():
            return label


def _links(keys: np.ndarray, bits: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``values`` that share a key; whole groups of equal ``keys``, which are sorted."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    left, right = [], []
    small = np.repeat(size, size) <= PAIRED
    for step in range(1, int(size[size <= PAIRED].max(initial=1))):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        differ = values[a] ^ values[a + step]
        # Values that agree in the left-out bit meet under the whole segment too.
        a = a[(np.bitwise_count(differ) <= max_bits) & ((bits[a] == 0) | (differ & bits[a] != 0))]
        left.append(values[a])
        right.append(values[a + step])
    for k in np.flatnonzero(size > PAIRED).tolist():
        own = values[first[k] : first[k] + size[k]]
        label = close_groups(own, max_bits)
        moved = label != np.arange(len(own))
        left.append(own[label[moved]])
        right.append(own[moved])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(src, dst)`` links that join all distinct fingerprints within ``max_bits`` bits of each other.

    Any two such fingerprints are joined by a path of links; a link itself always lies
    within one group of near-duplicates.
    """

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k in range(0, len(values), 20_000):
                part = values[k : k + 20_000]
                key, bit, place = _segment_keys(part, max_bits)
                columns = [pa.array(x.view(np.int64)) for x in (key, bit, part[place])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "bit", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)] * 3

        def out(part: list[np.ndarray]) -> pa.RecordBatch:
            src, dst = _links(*part, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], names=["src", "dst"])

        for batch in batches:
            new = [batch.column(c).to_numpy().view(np.uint64) for c in ("key", "bit", "fingerprint")]
            held = [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            whole = int(np.flatnonzero(held[0] == held[0][-1])[0]) if len(held[0]) else 0
            if whole:
                yield out([x[:whole] for x in held])
                held = [x[whole:] for x in held]
        if len(held[0]):
            yield out(held)

    keyed = distinct.select("fingerprint").mapInArrow(variants, "key long, bit long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at most
    ``max_bits`` bits apart; null only where no document of the group has an id.  Texts without
    words have fingerprint zero and are linked like any other.
    """
    shared_dir(docs.sparkSession)
    found = fingerprints(docs, width).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(close_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, for each group of near-duplicates.

    Rows that repeat an id count as one document.  A document without an id stays.
    """
    found = near_duplicates(docs, width, max_bits)
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (
        docs.join(copies, "doc_id", "left_anti")
        .withColumn("__row", row)
        .dropDuplicates(["doc_id", "__row"])
        .select(*docs.columns)
    )


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_corpus(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
