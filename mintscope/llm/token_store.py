"""Token ids on disk as directly addressable codes.

A segment holds the ids of many whole documents in sequence.  Each id is cut
into bytes, lowest first.  Level 0 stores the first byte of every id, level 1 the
second byte of those ids that have one, and so on.  A level's bitmap says which
of its ids go on, and a directory counts the set bits before every 512th one, so
any single id is found with one lookup per level and nothing else is decoded.

Segments are rows of a Parquet table: Spark commits its files as a whole, so a
lost executor leaves no half-written segment, and the store can live wherever
Spark reads and writes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintscope.llm.corpus import id_and_text, read_corpus
from mintscope.llm.encoding import word_encoder
from mintscope.session import new_run_dir

BLOCK_BITS = 512
SEGMENT_TOKENS = 2_000_000

SEGMENTS = "shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned, up to 32 bits) as directly addressable codes."""
    rest, parts, sizes = np.asarray(ids, dtype="<u4"), [], []
    while len(rest) or not sizes:
        more = rest > 0xFF
        padded = np.zeros(-(-len(rest) // BLOCK_BITS) * BLOCK_BITS, dtype=bool)
        padded[: len(rest)] = more
        counts = padded.reshape(-1, BLOCK_BITS).sum(axis=1, dtype="<u4")
        before = np.concatenate([np.zeros(1, "<u4"), np.cumsum(counts, dtype="<u4")[:-1]])[: len(counts)]
        parts += [rest.astype(np.uint8), np.packbits(padded, bitorder="little"), before]
        sizes.append(len(rest))
        rest = rest[more] >> 8
    head = np.array([len(sizes), *sizes], dtype="<u4")
    return b"".join([head.tobytes(), *(part.tobytes() for part in parts)])


class Codes:
    """Reads ids from the bytes that :func:`encode_ids` made."""

    def __init__(self, data: bytes):
        levels = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u4", levels, 4)
        at, self._levels = 4 + 4 * levels, []
        for size in map(int, sizes):
            blocks = -(-size // BLOCK_BITS)
            chunks = np.frombuffer(data, np.uint8, size, at)
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at + size)
            before = np.frombuffer(data, "<u4", blocks, at + size + len(bitmap))
            self._levels.append((chunks, bitmap, before))
            at += size + len(bitmap) + 4 * blocks

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Id number ``i``, read without decoding any other."""
        found = 0
        for level, (chunks, bitmap, before) in enumerate(self._levels):
            found |= int(chunks[i]) << 8 * level
            if not bitmap[i // 8] >> (i % 8) & 1:
                break
            block = i // BLOCK_BITS
            bits = np.unpackbits(bitmap[block * BLOCK_BITS // 8 : i // 8 + 1], bitorder="little")
            i = int(before[block]) + int(bits[: i % BLOCK_BITS].sum())
        return found

    def all(self) -> np.ndarray:
        """Every id, as unsigned 32-bit integers."""
        higher = np.zeros(0, "<u4")
        for chunks, bitmap, _ in reversed(self._levels):
            ids = chunks.astype("<u4")
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            ids[more] |= higher << 8
            higher = ids
        return higher


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaced: bool = False) -> None:
    """Write the token ids of all documents, in ascending order of ``doc_id``, to the new folder ``path``.

    ``tokenizer`` is a file of the tokenizers library that every executor can read;
    ``end_id`` closes each document.  Documents without an id come first; those that
    share an id are ordered by text.  A text is encoded whole, and an empty one is
    its end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, spaced), end_id.to_bytes(4, "little")
        shard, start, held, ids, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def segment() -> pa.RecordBatch:
            codes = encode_ids(np.frombuffer(b"".join(held), "<u4"))
            row = {"shard": shard, "start": start, "n_tokens": sum(sizes), "doc_ids": ids, "doc_tokens": sizes, "codes": codes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = encoder.encode(text.as_py()) + end
                held.append(found)
                ids.append(doc_id)
                sizes.append(len(found) // 4)
                if sum(sizes[-1:]) >= SEGMENT_TOKENS or len(held) % 256 == 0 and sum(sizes) >= SEGMENT_TOKENS:
                    yield segment()
                    start += sum(sizes)
                    held, ids, sizes = [], [], []
        if held:
            yield segment()

    schema = pa.schema(
        [("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("codes", pa.binary())]
    )
    rows = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are consecutive
    little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["codes"]).all().tobytes()
                ends = np.cumsum([0, *row["doc_tokens"]])
                # Some thousand documents at a time, so that long ones don't pile up.
                for k in range(0, len(row["doc_ids"]), 2000):
                    cut = ends[k : k + 2001]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][k : k + 2000], pa.int64()),
                            pa.array(cut[:-1] + row["start"] + row["before"], pa.int64()),
                            pa.array(np.diff(cut), pa.int64()),
                            pa.array([ids[4 * a : 4 * b] for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so the running sum and the broadcast stay small.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return segments.join(F.broadcast(shards), "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token ids, read them back, and give each one's place and checksum."""
    path = f"{new_run_dir(spark, 'token-store')}/tokens"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(read_corpus(spark, tables_dir), path, tokenizer, end_id=2)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
