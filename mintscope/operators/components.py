"""Connected components of a graph, and the circles of accounts that trade.

The edge list is rewritten until every component is a star around its
smallest node, by two alternating steps.  In the *large star* step each node
links its larger neighbours to the smallest node it sees; in the *small star*
step it links its smaller neighbours and itself to the smallest of them.
Paths shrink by about half each time, so a chain of a thousand links needs a
dozen rounds, whatever the order of its ids.

A round is two grouped minimums (combined before the shuffle) and two joins
of the edges with one row per node.  A node with very many edges makes one
join partition large; adaptive execution splits that partition, because the
other side has one row for the node.  Each round's edges are checkpointed,
which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def trade_edges(sales: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(src < dst)`` between sellers and winners."""
    s, w = F.col("seller_account"), F.col("winner_account")
    return (
        sales.filter(s.isNotNull() & w.isNotNull() & (s != w))
        .select(F.least(s, w).alias("src"), F.greatest(s, w).alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` are ``(src < dst)``; larger neighbours move to the smallest node in sight."""
    # A node's smallest neighbour is below it only where it is some edge's dst.
    lowest = edges.groupBy(F.col("dst").alias("src")).agg(F.min("src").alias("low"))
    return edges.join(lowest, "src", "left").select(
        F.coalesce("low", "src").alias("src"), "dst"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of these."""
    lowest = edges.groupBy("dst").agg(F.min("src").alias("low"))
    moved = edges.join(lowest, "dst").filter(F.col("src") != F.col("low"))
    return (
        moved.select(F.col("low").alias("src"), F.col("src").alias("dst"))
        .unionByName(lowest.select(F.col("low").alias("src"), "dst"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
            F.bit_xor(F.xxhash64("dst", "src")),
        ).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` per node of ``edges (src, dst)``; the label is its component's smallest node.

    Loops, repeated edges and either direction are fine; edges with a null end are ignored.
    """
    s, d = F.col("src"), F.col("dst")
    current = (
        edges.select(F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"))
        .filter(s.isNotNull() & d.isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    loops = current.filter(s == d).select("src")
    current = current.filter(s != d)
    seen, rounds = _fingerprint(current), 0
    while seen[0]:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        rounds += 1
        now = _fingerprint(current)
        log.info("components: round %d left %d edges", rounds, now[0])
        if now == seen:
            break
        seen = now
    return (
        current.select(F.col("dst").alias("node"), F.col("src").alias("label"))
        .unionByName(current.select(s.alias("node"), s.alias("label")))
        .unionByName(loops.select(s.alias("node"), s.alias("label")))
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )


def trade_network_components(sales: DataFrame) -> DataFrame:
    """Per account in a trade edge: its component (smallest id) and component size."""
    labels = connected_components(trade_edges(sales))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_id"),
        F.col("label").alias("component_id"),
        "component_size",
    )
