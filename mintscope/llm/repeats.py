"""Bringing together the parts of a corpus that may repeat, without comparing all with all.

A text is a row of units (words or bytes).  Two equal windows of ``length`` units have the
same smallest hash among their shorter runs of ``run`` units, so that hash is where they can
meet.  Neighbouring windows with the same smallest hash form one piece of text.  Pieces whose
hash occurs once in the corpus can't repeat anywhere and are dropped; of the others, equal
ones are told by their content's hash and only one copy goes on.  An index over the pieces of
some hashes then knows every repeat of their windows.

A passage that very many texts share gives one hash more different pieces than an index can
hold, since each text adds its own surroundings.  Such pieces are cut again by the smallest hash
among longer runs, which tell more of the surroundings apart; if need be, up to runs as long as the
window itself.

Hashes only decide what is compared: the indexes compare the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintscope.llm.words import PLAIN, mix, powers, text_blocks, word_hashes, word_spans
from mintscope.session import shared_dir

#: Units in one index, unless a single hash has more.
INDEX_UNITS = 1_500_000
#: Pieces whose places are sent to every task; more are joined by a shuffle of the texts.
BROADCAST = 2_000_000

#: ``span`` has the start in its upper half, then the size, and in the last bit whether the key is in the piece twice.
PIECE = "doc long, part int, key long, content long, span long"
SPANS = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Unit:
    """``split`` gives bytes and row offsets their units' start and end bytes, hashes, and units before each row."""

    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, before = word_spans(data, offsets, PLAIN[1])
    return starts, ends, word_hashes(data, starts, ends, PLAIN[0]), before


def _bytes(data: np.ndarray, offsets: np.ndarray):
    at = np.arange(len(data))
    return at, at + 1, mix(np.arange(1, 257, dtype=np.uint64))[data], offsets


WORDS, BYTES = Unit(_words), Unit(_bytes)


def identified(docs: DataFrame) -> DataFrame:
    """``(doc_id, doc, part, text)``: ``doc`` is the id, or the smallest number if null; ``part`` tells texts with one id apart."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", doc.alias("doc"), F.hash(text).alias("part"), text.alias("text"))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    rest = width - done
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def cut_pieces(codes: np.ndarray, before: np.ndarray, length: int, run: int) -> dict[str, np.ndarray]:
    """Pieces of the rows that end at ``before``: their row, key, content and span, as in ``PIECE``."""
    n, width = len(codes), length - run + 1
    if n < length:
        return {name: np.zeros(0, np.int64) for name in ("row", "key", "content", "span")}
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * up[:n], out=total[1:])
    runs = mix((total[run:] - total[: n - run + 1]) * down[: n - run + 1])
    least = _smallest(runs, width)
    row = np.repeat(np.arange(len(before) - 1), np.diff(before))
    row, last = row[: len(least)], row[length - 1 :]
    inside = row == last
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    final = np.flatnonzero(closes)
    end = final + length
    again = np.zeros(len(first), np.int64)
    around = np.arange(width)
    for k in range(0, len(first), 20_000):
        a, b = first[k : k + 20_000], final[k : k + 20_000]
        head = a + np.argmin(runs[a[:, None] + around], axis=1)
        tail = b + width - 1 - np.argmin(runs[b[:, None] + around[::-1]], axis=1)
        again[k : k + 20_000] = head != tail
    content = mix((total[end] - total[first]) * down[first] + (end - first).astype(np.uint64))
    return {
        "row": row[first],
        "key": least[first].view(np.int64),
        "content": content.view(np.int64),
        "span": (first - before[row[first]]) << 32 | (end - first) << 1 | again,
    }


def _repeated_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key occurs twice or more; they come sorted by key, and only one row is ever held back."""
    held, known = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys, times = batch.column("key").to_numpy(), 1 + (batch.column("span").to_numpy() & 1)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        size = np.diff(np.r_[first, len(keys)])
        keep = np.repeat((np.add.reduceat(times, first) > 1) | (keys[first] == known), size)
        held = None if keep[-1] else batch.slice(len(keys) - 1)
        known = keys[-1] if keep[-1] else None
        yield batch.filter(pa.array(keep))


def repeated_pieces(docs: DataFrame, unit: Unit, length: int, run: int) -> DataFrame:
    """The pieces of ``docs``, as :func:`identified`, that may share a window with another piece or within themselves.

    Columns are ``doc``, ``part``, ``key``, ``content``, ``start``, ``size`` and ``twice``, whether
    the key is in the piece more than once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, part = batch.column("doc").to_numpy(), batch.column("part").to_numpy()
            for first, data, offsets in text_blocks(batch.column("text")):
                *_, codes, before = unit.split(data, offsets)
                found = cut_pieces(codes, before, length, run)
                row = found.pop("row") + first
                yield pa.RecordBatch.from_pydict({"doc": doc[row], "part": part[row], **found})

    shared_dir(docs.sparkSession)
    pieces = docs.select("doc", "part", "text").mapInArrow(cut, PIECE)
    kept = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated_only, PIECE).checkpoint()
    done, crowded = [], kept
    while run < length and (large := large_keys(crowded)):
        run = length if length - run < 4 else (run + length) // 2
        inside = F.col("key").isin(large)
        done.append(crowded.filter(~inside))
        finer = cut_again(docs, crowded.filter(inside), unit, length, run)
        crowded = finer.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated_only, PIECE).checkpoint()
    kept = reduce(DataFrame.unionByName, done, crowded)
    return kept.select(
        *("doc", "part", "key", "content"),
        F.shiftright("span", 32).alias("start"),
        F.shiftright(F.col("span").bitwiseAND(2**32 - 1), 1).alias("size"),
        (F.col("span").bitwiseAND(1) == 1).alias("twice"),
    )


def large_keys(pieces: DataFrame) -> list[int]:
    """Keys whose different ``pieces`` have more than ``INDEX_UNITS`` units; the pieces of a key come together."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, size = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sums = np.add.reduceat((batch.column("span").to_numpy() & (2**32 - 1)) >> 1, first)
            own = keys[first]
            if own[0] == last:
                sums[0] += size
            elif size > INDEX_UNITS:
                own, sums = np.r_[last, own], np.r_[size, sums]
            last, size = own[-1], int(sums[-1])
            yield pa.RecordBatch.from_pydict({"key": own[:-1][sums[:-1] > INDEX_UNITS]})
        if size > INDEX_UNITS:
            yield pa.RecordBatch.from_pydict({"key": np.array([last], np.int64)})

    # With copies first, which needs no shuffle and leaves few keys or none.
    some = [row.key for row in pieces.mapInArrow(totals, "key long").collect()]
    if not some:
        return []
    size = F.shiftright(F.col("span").bitwiseAND(2**32 - 1), 1)
    different = pieces.filter(F.col("key").isin(some)).groupBy("key", "content").agg(F.max(size).alias("size"))
    return [row.key for row in different.groupBy("key").agg(F.sum("size").alias("size")).filter(F.col("size") > INDEX_UNITS).collect()]


def cut_again(docs: DataFrame, pieces: DataFrame, unit: Unit, length: int, run: int) -> DataFrame:
    """The windows in ``pieces``, in pieces by the smallest hash among runs of ``run`` units."""
    by_doc = pieces.groupBy("doc", "part").agg(F.collect_list("span").alias("own")).checkpoint()
    if by_doc.agg(F.sum(F.size("own"))).first()[0] <= BROADCAST:
        by_doc = F.broadcast(by_doc)  # some 20 bytes a piece; spares shuffling all texts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, part, own = batch.column("doc").to_numpy(), batch.column("part").to_numpy(), batch.column("own")
            for first, data, offsets in text_blocks(batch.column("text")):
                *_, codes, before = unit.split(data, offsets)
                # A text that is there twice has its spans twice.
                spans = [np.unique(own[first + k].values.to_numpy()) for k in range(len(offsets) - 1)]
                row = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
                start, size = np.concatenate(spans) >> 32, (np.concatenate(spans) & (2**32 - 1)) >> 1
                ends = np.r_[0, np.cumsum(size)]
                at = np.repeat(before[row] + start - ends[:-1], size) + np.arange(ends[-1])
                found = cut_pieces(codes[at], ends, length, run)
                piece = found.pop("row")
                found["span"] += start[piece] << 32
                places = row[piece] + first
                yield pa.RecordBatch.from_pydict({"doc": doc[places], "part": part[places], **found})

    return docs.join(by_doc, ["doc", "part"]).select("doc", "part", "text", "own").mapInArrow(cut, PIECE)


def find_spans(
    docs: DataFrame, pieces: DataFrame, unit: Unit, search: Callable[..., list[list[tuple[int, int]]]], alone: Column
) -> DataFrame:
    """``(key, content, first_doc, first_start, spans)``: the repeats in each different piece, found once.

    A piece that shares its key only with exact copies has the spans ``alone`` and isn't searched.
    """
    place = F.struct("doc", "start", "part")
    distinct = pieces.groupBy("key", "content").agg(
        F.min(place).alias("first"), F.max("size").alias("size"), F.max("twice").alias("twice"), F.count(F.lit(1)).alias("copies")
    )
    distinct = distinct.withColumn("contents", F.count(F.lit(1)).over(Window.partitionBy("key")))
    mixed = (F.col("contents") > 1) | F.col("twice")
    known = distinct.filter(~mixed).select(
        "key", "content", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"), alone.cast(SPANS).alias("spans")
    )
    return search_pieces(piece_texts(docs, distinct.filter(mixed), unit), unit, search).unionByName(known)


def piece_texts(docs: DataFrame, distinct: DataFrame, unit: Unit) -> DataFrame:
    """``key``, ``content``, first place, ``copies`` and ``bytes`` of each row of ``distinct`` pieces.

    Rows of ``docs`` that repeat id and text give their pieces again.
    """
    wanted = distinct.select("first.doc", "first.part", F.struct("key", "content", "first.start", "size", "copies").alias("piece"))
    by_doc = wanted.groupBy("doc", "part").agg(F.collect_list("piece").alias("pieces"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, part, own = (batch.column(name) for name in ("doc", "part", "pieces"))
            sizes = np.diff(own.offsets.to_numpy())
            fields = {f.name: own.flatten().field(f.name).to_numpy() for f in own.type.value_type}
            ends = np.r_[0, np.cumsum(sizes)]
            for first, data, offsets in text_blocks(batch.column("text")):
                starts, stops, _, before = unit.split(data, offsets)
                last = first + len(offsets) - 1
                some = slice(ends[first], ends[last])
                row = np.repeat(np.arange(last - first), sizes[first:last])
                a = before[row] + fields["start"][some]
                low, high = starts[a], stops[a + fields["size"][some] - 1]
                raw = data.tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        **{name: fields[name][some] for name in ("key", "content")},
                        "doc": doc.to_numpy()[first + row],
                        "start": fields["start"][some],
                        "copies": fields["copies"][some],
                        "bytes": pa.array([raw[i:j] for i, j in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
                    }
                )

    # All columns of docs, as in remove_spans, so that both joins read one shuffle of the texts.
    joined = docs.join(by_doc, ["doc", "part"])
    return joined.mapInArrow(extract, "key long, content long, doc long, start long, copies long, bytes binary")


def search_pieces(texts: DataFrame, unit: Unit, search: Callable[..., list[list[tuple[int, int]]]]) -> DataFrame:
    """``(key, content, first_doc, first_start, spans)``: what ``search`` returns for the pieces of whole keys, some ``INDEX_UNITS`` at a time.

    ``search`` gets the pieces' unit hashes in one array, the units before each piece, and the
    pieces' columns ``key``, ``doc``, ``start`` and ``copies``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(table: pa.Table) -> pa.RecordBatch:
            chunk = table.combine_chunks().to_batches()[0]
            # Hashing takes many times the memory of its text, so it goes block by block.
            blocks = [unit.split(data, offsets)[2:] for _, data, offsets in text_blocks(chunk.column("bytes"))]
            codes = np.concatenate([own for own, _ in blocks])
            before = np.r_[0, np.cumsum(np.concatenate([np.diff(ends) for _, ends in blocks]))]
            columns = {name: chunk.column(name).to_numpy() for name in ("key", "doc", "start", "copies")}
            spans = [[{"start": a, "end": b} for a, b in own] for own in search(codes, before, columns)]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            return pa.RecordBatch.from_arrays(
                [*(chunk.column(name) for name in ("key", "content", "doc", "start")), pa.array(spans, pa.list_(span))],
                names=["key", "content", "first_doc", "first_start", "spans"],
            )

        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            place = np.stack([batch.column("key").to_numpy(), batch.column("content").to_numpy()], axis=1)
            new = np.r_[last is None or bool((place[0] != last).any()), (place[1:] != place[:-1]).any(axis=1)]
            last = place[-1]
            batch = batch.filter(pa.array(new))
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= INDEX_UNITS * (1 if unit is BYTES else 6):
                table = pa.Table.from_batches(held)
                keys = table.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if whole:
                    yield out(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(b.column("bytes").nbytes for b in held)
        if held:
            yield out(pa.Table.from_batches(held))

    return texts.repartition("key").sortWithinPartitions("key", "content").mapInArrow(run, f"key long, content long, first_doc long, first_start long, spans {SPANS}")


def remove_spans(docs: DataFrame, spans: DataFrame, unit: Unit) -> DataFrame:
    """``(doc_id, n_units, n_removed, n_spans, kept)`` per row of ``docs``, without the units in ``spans``.

    ``spans`` has ``doc``, ``part``, ``start`` and ``end``, counted in units; they may overlap.
    ``kept`` is the list of byte ranges that stay, joined by a space if units are words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, own = batch.column("doc_id"), batch.column("spans")
            for first, data, offsets in text_blocks(batch.column("text")):
                starts, stops, _, before = unit.split(data, offsets)
                raw, rows = data.tobytes(), {"n_units": [], "n_removed": [], "n_spans": [], "kept": []}
                for k in range(len(offsets) - 1):
                    n, found = int(before[k + 1] - before[k]), own[first + k].as_py() or ()
                    edge = np.zeros(n + 1, np.int64)
                    for span in found:
                        edge[span["start"]] += 1
                        edge[span["end"]] -= 1
                    gone = np.cumsum(edge)[:n] > 0
                    rows["n_units"].append(n)
                    rows["n_removed"].append(int(gone.sum()))
                    rows["n_spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                    if unit is BYTES:
                        text = data[offsets[k] : offsets[k + 1]]
                        rows["kept"].append((text[~gone] if found else text).tobytes())
                    else:
                        stay = before[k] + np.flatnonzero(~gone)
                        rows["kept"].append(b" ".join([raw[a:b] for a, b in zip(starts[stay].tolist(), stops[stay].tolist(), strict=True)]))
                ids = doc_id.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(rows[c], pa.int64()) for c in list(rows)[:3]), pa.array(rows["kept"], pa.binary())],
                    names=["doc_id", *rows],
                )

    by_doc = spans.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.join(by_doc, ["doc", "part"], "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")


def everything() -> Column:
    """One span that covers a whole piece."""
    return F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))


def spans_of_copies(pieces: DataFrame, found: DataFrame, whole: Column) -> DataFrame:
    """Spans in the documents: those of each piece's ``found`` row, or all of the piece where ``whole`` holds."""
    joined = pieces.join(found, ["key", "content"])
    each = joined.select("doc", "part", "start", F.explode(F.when(whole, everything()).otherwise(F.col("spans"))).alias("span"))
    return each.select(
        "doc", "part", (F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.end")).alias("end")
    )
