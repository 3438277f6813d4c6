"""Circles of accounts in directed trade graphs: strongly connected components.

Two accounts belong together if each can reach the other.  Every account learns the smallest
account that reaches it and the smallest one it can reach.  Where these are the same
account, it belongs to that account's component.  Members of one component always learn the same
pair, so links between accounts with different pairs are cut, and what is left
is searched again.

A graph that fits into one task is searched there.  All larger ones are searched together, with their
links spread over the cluster.

Each step also asks the smallest account found so far what it has found itself, so a
ring of a thousand accounts takes about a dozen steps.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.session import stored_copy

log = logging.getLogger(__name__)

#: Links of a graph that one task searches on its own; some 50 bytes each.
WHOLE = 2_000_000


def circle_of(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node from 0 on, the smallest node of its component, given the links of a graph."""
    circle = np.arange(max(src.max(initial=-1), dst.max(initial=-1)) + 1)
    while len(src):
        above, below, seen = np.arange(len(circle)), np.arange(len(circle)), -1
        while (total := int(above.sum() + below.sum())) != seen:
            seen = total
            np.minimum.at(above, dst, above[src])
            np.minimum.at(below, src, below[dst])
            above, below = above[above], below[below]
        own = np.union1d(src, dst)
        own = own[above[own] == below[own]]
        circle[own] = above[own]
        left = (above[src] == above[dst]) & (below[src] == below[dst]) & (above[src] != below[src])
        src, dst = src[left], dst[left]
    return circle


def _circles_of_graph(links: pa.Table) -> pa.Table:
    nodes, place = np.unique(np.concatenate([links.column(c).to_numpy() for c in ("src", "dst")]), return_inverse=True)
    circle = circle_of(place[: len(links)], place[len(links) :])
    found = np.flatnonzero(np.bincount(circle, minlength=len(nodes))[circle] > 1)
    graph = np.full(len(found), links.column("graph")[0].as_py())
    return pa.table({"graph": graph, "node": nodes[found], "circle": nodes[circle[found]]})


def _trimmed(links: DataFrame) -> DataFrame:
    """``links`` without those from an account nothing leads to, or to one that leads nowhere."""
    reached = links.select("graph", F.col("dst").alias("src")).distinct()
    leading = links.select("graph", F.col("src").alias("dst")).distinct()
    return links.join(reached, ["graph", "src"], "left_semi").join(leading, ["graph", "dst"], "left_semi")


def _smallest_both_ways(links: DataFrame) -> DataFrame:
    """``(graph, node, above, below)``: the smallest node that reaches each node, and the smallest it reaches."""
    ends = links.select("graph", F.col("src").alias("node")).union(links.select("graph", F.col("dst").alias("node")))
    known = stored_copy(ends.distinct().select("graph", "node", F.col("node").alias("above"), F.col("node").alias("below")))
    down = links.select("graph", F.col("src").alias("node"), F.col("dst").alias("to"), F.lit(True).alias("down"))
    up = links.select("graph", F.col("dst").alias("node"), F.col("src").alias("to"), F.lit(False).alias("down"))
    both, seen = down.union(up), None
    while True:
        total = known.agg(F.sum(F.col("above").cast("decimal(38,0)")), F.sum(F.col("below").cast("decimal(38,0)"))).first()
        if total == seen:  # values only ever fall
            return known
        seen = total
        told = known.join(both, ["graph", "node"]).select(
            "graph", F.col("to").alias("node"), F.when(F.col("down"), F.col("above")).alias("above"), F.when(~F.col("down"), F.col("below")).alias("below")
        )
        known = stored_copy(known.union(told).groupBy("graph", "node").agg(F.min("above").alias("above"), F.min("below").alias("below")))
        for name in ("above", "below"):
            further = known.select("graph", F.col("node").alias(name), F.col(name).alias("further"))
            known = known.join(further, ["graph", name]).select(
                "graph", "node", *(F.col("further").alias(c) if c == name else c for c in ("above", "below"))
            )
        known = stored_copy(known)


def strong_components(links: DataFrame) -> DataFrame:
    """``(graph, node, circle)`` for the nodes of every component of two or more; ``circle`` is its smallest node.

    ``links (graph, src, dst)`` are directed.  Links with a null and links from a node to itself don't count.
    """
    left = links.select("graph", "src", "dst").filter("graph is not null and src != dst").distinct()
    left = stored_copy(_trimmed(stored_copy(left)))
    large = left.groupBy("graph").count().filter(F.col("count") > WHOLE).select("graph")
    small = left.join(large, "graph", "left_anti").groupBy("graph").applyInArrow(_circles_of_graph, "graph long, node long, circle long")
    return small.union(_search_spread(stored_copy(left.join(large, "graph", "left_semi"))))


def _search_spread(left: DataFrame) -> DataFrame:
    """:func:`strong_components` of graphs of any size."""
    found = None
    while not left.isEmpty():
        known = _smallest_both_ways(left)
        done = known.filter("above = below").select("graph", "node", F.col("above").alias("circle"))
        found = done if found is None else found.union(done)
        rest = known.filter("above != below").withColumn("pair", F.struct("above", "below")).select("graph", "node", "pair")
        src, dst = rest.toDF("graph", "src", "src_pair"), rest.toDF("graph", "dst", "dst_pair")
        left = left.join(src, ["graph", "src"]).join(dst, ["graph", "dst"]).filter("src_pair = dst_pair").select("graph", "src", "dst")
        left = stored_copy(_trimmed(stored_copy(left)))
        log.info("components: links left to search: %d", left.count())
    if found is None:
        return left.select("graph", F.col("src").alias("node"), F.col("src").alias("circle"))
    found = stored_copy(found)
    several = found.groupBy("graph", "circle").count().filter("count > 1").select("graph", "circle")
    return found.join(several, ["graph", "circle"], "left_semi").select("graph", "node", "circle")
