"""A Merkle manifest of a dataset: one root hash, and for every document the proof that it belongs.

Documents of one language, in the order of their ids, are the leaves of a tree; the
roots of the languages are the leaves of the last tree.  Every ``fanout`` consecutive
nodes become one, until one is left.  A document's proof lists, level by level, what
stands before and after its node among these siblings.

Leaves are dealt out in aligned blocks, and each block builds its own subtree.  Above
the blocks, roots are swapped as in a butterfly network: in round r the ``fanout`` blocks
that differ only in digit r of their number exchange what they hold, and each of them
hashes the common ancestor for itself.  After the last round every block knows its whole
upper proof and the root, so nothing has to be passed down again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintscope.llm.order import numbered, numbered_within

#: Leaves of a block; rounded down to a power of the fanout.
BLOCK = 4096

PROOF = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def subtree(nodes: list[str], fanout: int, least: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """Root over ``nodes``, and for each level what stands before and after every node among its siblings.

    Levels end when one node is left, but not before there are ``least`` of them.
    """
    levels = []
    while len(nodes) > 1 or len(levels) < least:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        before = ["".join(run[:k]) for run in runs for k in range(len(run))]
        after = ["".join(run[k + 1 :]) for run in runs for k in range(len(run))]
        levels.append((before, after))
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], levels


def _proofs(levels: list[tuple[list[str], list[str]]], fanout: int, upper: list[dict], size: int) -> pa.Array:
    """One list of levels per leaf: those of its block, then ``upper``, which all of them share."""
    shared = [([level["before"]], [level["after"]]) for level in upper]
    starts = np.cumsum([0] + [len(before) for before, _ in levels + shared])
    leaf = np.arange(size)
    places = [starts[k] + leaf // fanout**k for k in range(len(levels))]
    places += [np.full(size, starts[len(levels) + k]) for k in range(len(shared))]
    order = pa.array(np.stack(places, 1).ravel() if places else np.zeros(0, np.int64))
    sides = [pa.array([text for level in levels + shared for text in level[side]], pa.string()).take(order) for side in (0, 1)]
    ends = pa.array(np.arange(size + 1, dtype=np.int32) * len(places))
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, names=["before", "after"]))


def exchange_roots(nodes: DataFrame, fanout: int = 2) -> DataFrame:
    """``nodes (tree, place, size, hash)`` with ``root`` and ``proof`` in place of ``hash``.

    ``place`` counts from 0 to ``size`` - 1 within each tree.  Every round shuffles one row per node.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    steps = [1]
    while steps[-1] < largest:
        steps.append(steps[-1] * fanout)
    # Empty nodes fill each tree up to a power of the fanout, so that every node has all its partners.
    full = F.array_min(F.filter(F.array(*map(F.lit, steps)), lambda step: step >= F.col("size")))
    state = nodes.select(
        "tree", "size", F.col("place").alias("real"), "hash",
        F.explode(F.sequence("place", full.cast("long") - 1, "size")).alias("place"),
        F.array().cast(PROOF).alias("proof"),
    ).withColumn("hash", F.when(F.col("place") == F.col("real"), F.col("hash")))
    for step in steps[:-1]:
        digit = F.floor(F.col("place") / step) % fanout
        partners = Window.partitionBy("tree", "partners").orderBy("place")
        side = {
            "before": partners.rowsBetween(Window.unboundedPreceding, -1),
            "after": partners.rowsBetween(1, Window.unboundedFollowing),
        }
        run = F.concat("before", F.coalesce("hash", F.lit("")), "after")
        climbs = F.col("size") > step
        state = (
            state.withColumn("partners", F.col("place") - digit * step)
            .withColumns({name: F.array_join(F.collect_list("hash").over(window), "") for name, window in side.items()})
            .select(
                "tree", "size", "real", "place",
                F.when(climbs, F.when(run != "", F.sha2(run, 256))).otherwise(F.col("hash")).alias("hash"),
                F.when(climbs, F.concat("proof", F.array(F.struct("before", "after")))).otherwise(F.col("proof")).alias("proof"),
            )
        )
    return state.filter("place = real").select("tree", "place", "size", F.col("hash").alias("root"), "proof")


def merkle_manifest(docs: DataFrame, leaf: Column, present: Column | None = None, fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """``(doc_id, leaf, present, subroot, root, proof)`` per row of ``docs``.

    ``leaf`` hashes a document as it was recorded.  ``present`` hashes it as it is now, for
    checking it with :func:`folded`; it is the same if left out.  ``subroot`` is the root of the
    document's language.  A null language is a tree of its own, the first; documents without an id
    come first in theirs, and rows that repeat an id are ordered by their leaves.  No documents,
    no rows.
    """
    depth = 0
    while fanout ** (depth + 1) <= block:
        depth += 1
    width = fanout**depth
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), (leaf if present is None else present).alias("present"))
    placed = numbered_within(leaves, "lang", "doc_id", "leaf")
    # The number of documents before a language names its tree, and orders the trees.
    blocks = placed.select(
        F.col("before").alias("tree"), F.floor(F.col("place") / width).alias("block"), "place", "size", "doc_id", "leaf", "present"
    )

    def levels(rows: pa.Table):
        rows = rows.sort_by("place")
        nodes = rows.column("leaf").to_pylist()
        return rows, *subtree(nodes, fanout, depth if rows.column("size")[0].as_py() > width else 0)

    def block_root(rows: pa.Table) -> pa.Table:
        first = rows.slice(0, 1)
        size = -(-first.column("size")[0].as_py() // width)
        columns = [first.column("tree"), first.column("block"), pa.array([size]), pa.array([levels(rows)[1]])]
        return pa.table(columns, names=["tree", "place", "size", "hash"])

    def proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, _, own = levels(rows)
        upper = above.to_pylist()[0]
        same = [pa.array([upper[name]] * len(rows), pa.string()) for name in ("subroot", "root")]
        columns = [rows.column(name) for name in ("doc_id", "leaf", "present")]
        columns += [*same, _proofs(own, fanout, upper["proof"], len(rows))]
        return pa.table(columns, names=["doc_id", "leaf", "present", "subroot", "root", "proof"])

    roots = blocks.groupBy("tree", "block").applyInArrow(block_root, "tree long, place long, size long, hash string")
    lower = exchange_roots(roots, fanout).withColumnRenamed("root", "subroot").checkpoint()
    langs = numbered(lower.filter("place = 0").select("tree", F.col("subroot").alias("hash")), "tree").checkpoint()
    subroots = langs.select(F.lit(0).alias("tree"), "place", F.lit(langs.count()).cast("long").alias("size"), "hash")
    tops = exchange_roots(subroots, fanout).select("place", "root", F.col("proof").alias("above"))
    top = langs.join(tops, "place").select("tree", "root", "above")
    upper = lower.join(top, "tree").select(
        "tree", F.col("place").alias("block"), "subroot", "root", F.concat("proof", "above").alias("proof")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        blocks.groupBy("tree", "block")
        .cogroup(upper.groupBy("tree", "block"))
        .applyInArrow(proofs, f"doc_id {kind}, leaf string, present string, subroot string, root string, proof {PROOF}")
    )
