"""The trie of conversations: what they share from their beginning on.

Every distinct sequence of first turns is a node.  Nodes get their names as in a van Emde
Boas layout: sequences are cut at half their depth, the part above the cut and the part
below it are named on their own, both by the same rule, and the name of the cut prefix is
then grafted onto every name below.  All cuts of one size are made at once, so a sequence
of n turns takes log n steps.

Totals go the other way.  Each node counts for the smallest conversation that passes
through it, so the nodes of a conversation form one path down to its end.  On such a path,
totals below a cut are grafted upward in log n steps, and what a path holds in all
is added to the nodes through which it branched off.

Long conversations are cut into blocks first, whose own names and totals follow the same
rule one level up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.llm.order import numbered_within
from mintscope.llm.words import mix
from mintscope.session import shared_dir

#: Turns of one conversation that a task holds at once, as a power of two.
BLOCK_BITS = 10
#: Conversation ids joined into one text at a time.
PIECE = 20_000

_FACTORS = np.array([[0x9E3779B97F4A7C15], [0xD6E8FEB86659FD93]], np.uint64)


def graft_names(names: np.ndarray, start: np.ndarray, place: np.ndarray) -> None:
    """Turn the names of single turns into names of all turns up to them, in place.

    ``names`` has two rows of 64-bit numbers, which together are a name.  ``start`` is the
    position at which each turn's sequence begins, and ``place`` its number there.
    """
    half = 1
    while half <= place.max(initial=0):
        below = np.flatnonzero(place // half % 2)
        cut = start[below] + place[below] // half * half - 1
        names[:, below] = mix(names[:, cut] * _FACTORS + names[:, below])
        half *= 2


def graft_totals(totals: np.ndarray, start: np.ndarray, place: np.ndarray) -> None:
    """Add to each position of a sequence what stands after it, in place."""
    half, size = 1, np.bincount(start, minlength=len(start))[start]
    while half <= place.max(initial=0):
        cut = (place // half + 1) * half
        above = np.flatnonzero((place // half % 2 == 0) & (cut < size))
        totals[:, above] += totals[:, start[above] + cut[above]]
        half *= 2


def _blockwise(rows: DataFrame, graft: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> DataFrame:
    """``rows (conv_id, place, x, y)`` with ``block`` and with ``graft`` applied to ``x`` and ``y`` of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            sizes = items.value_lengths().to_numpy()
            flat, start = items.flatten(), np.repeat(np.cumsum(sizes) - sizes, sizes)
            values = np.stack([flat.field(name).to_numpy() for name in ("x", "y")])
            graft(values.view(np.uint64), start, np.arange(len(start)) - start)
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [batch.column("conv_id").take(row), batch.column("block").take(row), flat.field("place"), *map(pa.array, values)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "block", "place", "x", "y"])

    blocks = rows.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "x", "y"))).alias("items")
    )
    return blocks.mapInArrow(run, "conv_id long, block long, place long, x long, y long")


def _several_blocks(rows: DataFrame) -> bool:
    return (rows.agg(F.max("place")).first()[0] or 0) >> BLOCK_BITS > 0


def prefix_names(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, x, y)``: a name for the first ``place`` + 1 turns of a conversation.

    ``x`` and ``y`` of ``turns`` name single turns; places count from 0 without gaps.
    """
    inside = _blockwise(turns, graft_names)
    if not _several_blocks(turns):
        return inside.drop("block")
    inside = inside.checkpoint()
    ends = inside.filter(F.col("place") % (1 << BLOCK_BITS) == (1 << BLOCK_BITS) - 1)
    cuts = prefix_names(ends.select("conv_id", F.col("block").alias("place"), "x", "y")).select(
        "conv_id", (F.col("place") + 1).alias("block"), F.col("x").alias("cut_x"), F.col("y").alias("cut_y")
    )
    grafted = [
        F.when(F.col("block") == 0, F.col(name)).otherwise(F.xxhash64(F.lit(name), f"cut_{name}", name)).alias(name) for name in "xy"
    ]
    return inside.join(cuts, ["conv_id", "block"], "left").select("conv_id", "place", *grafted)


def path_totals(path: DataFrame) -> DataFrame:
    """``path (conv_id, place, x, y)`` with ``x`` and ``y`` summed from each place to the conversation's last."""
    inside = _blockwise(path, graft_totals)
    if not _several_blocks(path):
        return inside.drop("block")
    inside = inside.checkpoint()
    blocks = inside.groupBy("conv_id", F.col("block").alias("place")).agg(F.max_by("x", -F.col("place")).alias("x"), F.max_by("y", -F.col("place")).alias("y"))
    after = path_totals(blocks).select("conv_id", (F.col("place") - 1).alias("block"), F.col("x").alias("after_x"), F.col("y").alias("after_y"))
    grafted = [(F.col(name) + F.coalesce(f"after_{name}", F.lit(0))).alias(name) for name in "xy"]
    return inside.join(after, ["conv_id", "block"], "left").select("conv_id", "place", *grafted)


def _listed(ends: DataFrame) -> DataFrame:
    """``(x, y, ends_sha256)`` of ``ends (x, y, conv_id)``: a hash of each node's ids, ascending and joined by commas."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, ids = (batch.column(k).to_numpy() for k in range(3))
            new = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])][: len(x)])
            cuts = np.union1d(new, np.arange(0, len(x), PIECE)).tolist()
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, [*cuts[1:], len(x)], strict=True)]
            columns = [pa.array(x[cuts]), pa.array(y[cuts]), pa.array(ids[cuts]), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["x", "y", "first", "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"x": n[0], "y": n[1], "ends_sha256": d} for n, d in rows], schema=schema)

        schema = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for x, y, text in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "text")), strict=True):
                if node == (x, y):
                    sha.update(b",")
                else:
                    done += [(node, sha.hexdigest())] if node else []
                    node, sha = (x, y), hashlib.sha256()
                sha.update(text.encode())
            yield out(done)
        if node:
            yield out([(node, sha.hexdigest())])

    order = "x", "y", "conv_id"
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(join, "x long, y long, first long, text string")
    return pieces.repartition("x", "y").sortWithinPartitions("x", "y", "first").mapInArrow(digest, "x long, y long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) in ``turns``, the empty one included.

    ``conv_id`` and ``depth`` name a node: the smallest conversation that begins with it, and its
    number of turns.  Further columns are ``parent_conv_id``, ``n_convs`` (conversations that begin with it),
    ``n_children``, and over the subtree ``n_leaves`` and ``saved_tokens`` (words that need not be
    stored again for further conversations).  ``ends_sha256`` hashes the ids of the conversations that end there.

    Turns are ordered by ``turn``, nulls first, then by role and content; repeated rows are
    turns of their own.  A null role or text counts as empty, and rows without ``conv_id`` are left
    out.  ``conversations`` may name more conversations, which have no turns.  Without any, there are no rows.
    """
    shared_dir(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    single = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("check"), role, text).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = numbered_within(single, "conv_id", "turn", "role", "x", "y").select("conv_id", "place", "size", "x", "y", "words").checkpoint()
    named = prefix_names(placed.select("conv_id", "place", "x", "y"))
    # The node above a turn is the one that the turn before it leads to.
    above = named.select("conv_id", (F.col("place") + 1).alias("place"), F.col("x").alias("up_x"), F.col("y").alias("up_y"))
    ids = placed.filter("place = 0").select("conv_id", "size")
    if conversations is not None:
        more = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("size"))
        ids = ids.unionByName(more).groupBy("conv_id").agg(F.max("size").alias("size"))
    zero = F.lit(0).cast("long")
    root = ids.select("conv_id", zero.alias("depth"), "size", zero.alias("x"), zero.alias("y"), zero.alias("words"))
    steps = (
        placed.drop("x", "y")
        .join(named, ["conv_id", "place"])
        .join(above, ["conv_id", "place"], "left")
        .select(
            "conv_id", (F.col("place") + 1).alias("depth"), "size", "x", "y", "words",
            F.coalesce("up_x", zero).alias("up_x"), F.coalesce("up_y", zero).alias("up_y"),
        )
        .unionByName(root, allowMissingColumns=True)
        .checkpoint()
    )

    nodes = steps.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.max(name).alias(name) for name in ("depth", "words", "up_x", "up_y")),
    ).checkpoint()
    children = nodes.filter("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        nodes.join(children, ["x", "y"], "left")
        .join(parents, ["up_x", "up_y"], "left")
        .withColumn("n_children", F.coalesce("n_children", zero))
        .drop("up_x", "up_y")
        .checkpoint()
    )

    saved = (F.col("n_convs") - 1) * F.col("words")
    own = path_totals(
        nodes.select("conv_id", F.col("depth").alias("place"), saved.alias("x"), (F.col("n_children") == 0).cast("long").alias("y"))
    ).select("conv_id", F.col("place").alias("depth"), F.col("x").alias("saved"), F.col("y").alias("leaves")).checkpoint()
    paths = own.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min_by("saved", "depth").alias("saved"), F.min_by("leaves", "depth").alias("leaves")
    )
    branched = (
        steps.join(paths, "conv_id")
        .filter("depth < top")
        .groupBy("x", "y")
        .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
    )
    ends = _listed(steps.filter("depth = size"))
    return (
        nodes.join(own, ["conv_id", "depth"])
        .join(branched, ["x", "y"], "left")
        .join(ends, ["x", "y"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
