"""Near-duplicate documents by the overlap of their word shingles.

Each of many universal hash functions keeps its minimum over a document's shingles; two
documents agree in a minimum with a probability equal to their similarity.  The minima
are cut into bands, and documents that agree in a whole band are candidates.  Within such
a bucket, the share of equal minima first tells which pairs are worth a look, and the
full shingle sets then decide.

Documents with equal sets count as one, buckets with the same members are looked at once,
and a bucket yields only as many links as join its groups, however many pairs are similar.
A bucket too large for one task is dealt out in parts that have some members in common.
Members whose links these leave open are then held against all others of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import id_and_text, read_corpus
from mintscope.llm.words import LETTERS, PLAIN, mix, text_blocks, word_hashes, word_spans
from mintscope.operators.components import connected_components
from mintscope.session import shared_dir

#: Bands and minima in each.  Of pairs with a similarity of 0.8, 3 in a million share no band.
BANDS, ROWS = 32, 5
#: Shingles that one task compares at a time.
PART = 400_000
#: Members that all parts of a large bucket have in common.
SHARED = 8

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = 4) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    A-Z count as lower case and words are runs of anything but ASCII white space.  A text of
    fewer than ``width`` words is one shingle; one without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        starts, ends, before = word_spans(data, offsets, PLAIN[1])
        words = word_hashes(data, starts, ends, LETTERS[0])
        run = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            run += words[k : k + len(run)] * _PLACES[k]
        run = mix(run)
        for first, last in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if last - first >= width:
                yield np.unique(run[first : last - width + 1])
            else:
                own = words[first:last]
                # The count keeps short texts apart from shingles of full width.
                yield mix((own * _PLACES[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))[: len(own)]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each hash function takes on ``shingles``."""
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(lowest, (short[k : k + 2048, None] * _FACTORS + _SHIFTS).min(0), out=lowest)
    return lowest


def _digest(shingles: np.ndarray) -> bytes:
    """16 bytes that tell a set of shingles from any other."""
    return b"".join(mix(shingles * factor).sum(dtype=np.uint64).tobytes() for factor in _PLACES[-2:])


def sketches(docs: DataFrame, width: int = 4) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)`` per row of ``docs``: its set's size and hash, and a key for each band."""
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, lowest = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                digests.append(_digest(shingles))
                lowest.append(minima(shingles))
            bands = np.array(lowest, np.uint64).reshape(-1, BANDS, ROWS)
            keys = mix((bands * _PLACES[:ROWS]).sum(2, dtype=np.uint64) + salts)
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            listed = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), listed]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "bands"])

    rows = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``(node, shingles, signature)`` of ``nodes (node, digest, one)``; ``one`` is the id of a document with that set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            # Rows that repeat an id may have other texts.
            own = [k for k, digest in enumerate(batch.column("digest").to_pylist()) if _digest(sets[k]) == digest]
            columns = [
                batch.column("node").take(pa.array(own, pa.int64())),
                pa.array([sets[k].tobytes() for k in own], pa.binary()),
                pa.array([minima(sets[k]).astype(np.uint8).tobytes() for k in own], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles", "signature"])

    texts = id_and_text(docs).join(nodes, F.col("doc_id").cast("long").eqNullSafe(F.col("one")))
    return (
        texts.select("node", "digest", "text")
        .mapInArrow(run, "node long, shingles binary, signature binary")
        .dropDuplicates(["node"])
    )


def links_within(sets: list[np.ndarray], signatures: np.ndarray, labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar ``sets`` that join all those whom a chain of similar ones connects.

    Sets with the same label are joined already.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(codes.max() + 1, bool)
    labels, links = np.unique(labels, return_inverse=True)[1], []
    # Four standard deviations below the limit; one in 256 minima looks equal by chance.
    share = percent / 100
    least = share - 4 * (share * (1 - share) / signatures.shape[1]) ** 0.5
    # Members close to many others come first: they join most of a group at once.
    some = signatures[:: max(1, len(sets) // 16)]
    order = np.argsort(-sum((signatures == other).sum(1) for other in some), kind="stable")
    for k, one in enumerate(order.tolist()):
        rest = order[k + 1 :]
        rest = rest[labels[rest] != labels[one]]
        rest = rest[(signatures[rest] == signatures[one]).mean(1) >= least]
        if not len(rest):
            continue
        own = codes[starts[one] : starts[one] + sizes[one]]
        present[own] = True
        common = np.add.reduceat(present[codes], starts, dtype=np.int64)[rest]
        present[own] = False
        similar = rest[100 * common >= percent * (sizes[one] + sizes[rest] - common)]
        groups, first = np.unique(labels[similar], return_index=True)
        links += [(one, int(other)) for other in similar[first]]
        labels[np.isin(labels, groups)] = labels[one]
    return links


def _links(rows: DataFrame, sets: DataFrame, percent: int, *group: str) -> DataFrame:
    """``(src, dst)`` links between the members of each ``group`` of ``rows (node, label, *group)``."""

    def run(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        nodes = members.column("node").to_numpy()
        shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.column("shingles")]
        signatures = np.array([np.frombuffer(s.as_buffer(), np.uint8) for s in members.column("signature")])
        found = np.array(links_within(shingles, signatures, members.column("label").to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"src": nodes[found[:, 0]], "dst": nodes[found[:, 1]]})

    return rows.join(sets, "node").groupBy(*group).applyInArrow(run, "src long, dst long")


def _buckets(distinct: DataFrame) -> DataFrame:
    """``(band, node, size, parts, part)``: members of all different buckets, dealt out in parts."""
    members = distinct.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = (
        members.groupBy("band")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.bit_xor(F.xxhash64("node")).alias("content"))
        .filter("n > 1")
        .groupBy("n", "total", "content")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("total") / PART).alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return members.join(buckets, "band").select("band", "node", F.col("n_shingles").alias("size"), "parts", part.alias("part"))


def _with_shared(members: DataFrame) -> DataFrame:
    """``members`` with some members of each large bucket in all of its parts."""
    turn = F.pmod(F.xxhash64("node", F.lit("shared")), F.lit(SHARED))
    some = [F.min(F.when(turn == k, F.col("node"))) for k in range(SHARED)]
    shared = (
        members.filter("parts > 1")
        .groupBy("band", "parts")
        .agg(F.array_compact(F.array(*some)).alias("nodes"))
        .select("band", F.explode("nodes").alias("node"), "parts")
        .select("band", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    )
    return members.select("band", "node", "part").unionByName(shared).distinct()


def _left_open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``(band, row, part, node, label)``: members outside their bucket's main group, with all others of the bucket."""
    label = F.coalesce("label", "node")
    known = members.filter("parts > 1").join(labels, "node", "left").withColumn("label", label).checkpoint()
    groups = known.groupBy("band", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    main = groups.groupBy("band").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("size").alias("all"), F.max_by("size", F.struct("n", "label")).alias("own")
    )
    rows = main.select("band", "main", F.ceil((F.col("all") - F.col("own")) / PART).alias("rows")).filter("rows > 0")
    known = known.join(rows, "band")
    row = F.pmod(F.xxhash64("node", F.lit("row")), F.col("rows"))
    others = known.filter("label != main").select(
        "band", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "label"
    )
    everyone = known.select("band", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), "part", "node", "label")
    return everyone.unionByName(others).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Documents are linked if their distinct shingles have ``percent`` per cent or more in common,
    and ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts that are null, empty
    or without words have no shingles and no links.  A document without an id takes part like
    any other; ``component_id`` is null only where no document of the group has one.
    """
    shared_dir(docs.sparkSession)
    found = sketches(docs, width).checkpoint()
    distinct = (
        found.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first", "one.*")
        .checkpoint()
    )
    members = _buckets(distinct).checkpoint()
    needed = distinct.join(members.select("node").distinct(), "node").select("node", "digest", F.col("doc_id").alias("one"))
    sets = _full_sets(docs, needed, width).checkpoint()
    links = _links(_with_shared(members).withColumn("label", F.col("node")), sets, percent, "band", "part").distinct().checkpoint()
    labels = connected_components(links).checkpoint()
    if not members.filter("parts > 1").isEmpty():
        more = _links(_left_open(members, labels), sets, percent, "band", "row", "part").distinct()
        labels = connected_components(links.unionByName(more))
    grouped = distinct.join(labels, "node", "left").select("digest", "first", F.coalesce("label", "node").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "label").select("digest", "component_id")
    return found.join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles and near-duplicate group of every document, and whether it is the one to keep."""
    found = near_duplicate_groups(read_corpus(spark, tables_dir))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
