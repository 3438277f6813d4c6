"""Connected components against a union-find over the same edges."""

import random

import pytest

from mintscope import jobs
from mintscope.operators.components import connected_components, trade_network_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m}


def test_chain_and_star(spark):
    # A long chain needs several rounds; a star has one hub of high degree.
    pairs = [(i, i + 1) for i in range(100, 140)] + [(1, j) for j in range(200, 260)] + [(500, 501)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    want = _union_find(pairs)
    assert got == {k: v[0] for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_components_match_union_find(spark, data_dir, scale):
    db = jobs._db(spark, f"{data_dir}/{scale}")
    pairs = [
        (r.seller_account, r.winner_account)
        for r in db.sales.select("seller_account", "winner_account").collect()
        if r.seller_account is not None and r.winner_account is not None
        and r.seller_account != r.winner_account
    ]
    want = _union_find(pairs)
    got = {r.account_id: (r.component_id, r.component_size) for r in trade_network_components(db.sales).collect()}
    assert got == want


@pytest.mark.parametrize("order", ["descending", "shuffled"])
def test_thousand_links_in_a_chain(spark, order):
    ids = list(range(1001, 0, -1))
    if order == "shuffled":
        random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src bigint, dst bigint")
    assert {(r.node, r.label) for r in connected_components(edges).collect()} == {(i, 1) for i in ids}
