"""Market history against plain Python on random markets with one hot asset, collection and account."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from mintscope import schemas
from mintscope.operators import circles
from mintscope.operators.circles import strong_components
from mintscope.operators.sequence import with_runs
from mintscope.plans import market
from mintscope.sources.warehouse import Warehouse

START = datetime(2021, 1, 4, tzinfo=timezone.utc)


def _sales(rng, n=600):
    rows = []
    for k in range(n):
        asset = rng.choice([1, None, *range(2, 40)]) if rng.random() < 0.6 else 1
        owner = lambda: rng.choice([None, 1, 1, *range(2, 30)])
        rows.append({
            "id": k, "time": START + timedelta(hours=rng.randrange(24 * 200)), "asset_id": asset,
            "collection_id": rng.choice([None, 7]) if asset is None else asset % 4, "payment_symbol": rng.choice(["ETH", "ETH", "USDC", None]),
            "total_price": rng.choice([None, 0.0, float("nan"), float("inf"), *[rng.random() * 9 for _ in range(20)]]),
            "seller_account": owner(), "winner_account": owner(),
        })
    return rows


def _table(spark, name, rows):
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).repartition(5)


@pytest.fixture(scope="module")
def sales():
    return _sales(random.Random(5))


@pytest.fixture(scope="module")
def db(spark, sales):
    return Warehouse(
        _table(spark, "nft_sales", sales),
        accounts=_table(spark, "nft_accounts", [{"id": i, "address": f"0x{i}"} for i in range(1, 25)]),
        collections=_table(spark, "nft_collections", [{"id": i, "slug": f"s{i}"} for i in range(3)]),
    )


def _reach(links):
    """For each node all nodes it reaches."""
    reach = {n: {n} for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                changed = True
    return reach


def _circles(links):
    reach = _reach(links)
    return {n: min(m for m in reach[n] if n in reach[m]) for n in reach if any(m != n and n in reach[m] for m in reach[n])}


@pytest.mark.parametrize("whole", [circles.WHOLE, 10])
def test_strong_components(spark, monkeypatch, whole):
    monkeypatch.setattr(circles, "WHOLE", whole)
    rng, links = random.Random(2), []
    links += [(0, k, (k + 1) % 40) for k in range(40)]  # one long ring
    links += [(1, k, k + 1) for k in range(30)]  # a chain
    links += [(2, rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    links += [(3, 5, 3), (3, 3, 5), (3, 5, 9), (3, 9, 11), (3, 11, 9), (3, 1, 5), (3, 2, 2), (3, None, 1), (None, 1, 2), (None, 2, 1)]
    found = strong_components(spark.createDataFrame(links, "graph long, src long, dst long").repartition(3))
    expected = set()
    for graph in range(4):
        own = _circles([(a, b) for g, a, b in links if g == graph and a is not None])
        expected |= {(graph, node, circle) for node, circle in own.items()}
    assert {tuple(r) for r in found.collect()} == expected


def test_wash_trading(db, sales):
    found = {r.collection_id: r for r in market.collection_wash_trading(db).collect()}
    groups = defaultdict(list)
    for s in sales:
        if s["collection_id"] is not None:
            groups[s["collection_id"]].append(s)
    assert set(found) == set(groups)
    for collection, own in groups.items():
        circle = _circles([(s["seller_account"], s["winner_account"]) for s in own if s["seller_account"] and s["winner_account"]])
        inside = [
            s for s in own
            if s["seller_account"] != s["winner_account"] and circle.get(s["seller_account"], -1) == circle.get(s["winner_account"], -2)
        ]
        row = found[collection]
        assert (row.circles, row.circle_accounts) == (len(set(circle.values())), len(circle))
        assert (row.circle_sales, row.sales, row.slug) == (len(inside), len(own), f"s{collection}" if collection < 3 else None)


def test_price_index(db, sales):
    paid = [s for s in sales if s["payment_symbol"] == "ETH" and s["asset_id"] and s["total_price"] and 0 < s["total_price"] < math.inf]
    by_asset = defaultdict(list)
    for s in sorted(paid, key=lambda s: (s["time"], s["id"])):
        by_asset[s["asset_id"]].append(((s["time"] - START).days // 7, math.log(s["total_price"])))
    changes = [(a[0], b[0], b[1] - a[1]) for own in by_asset.values() for a, b in zip(own, own[1:]) if a[0] != b[0]]
    weeks = sorted({w for pair in changes for w in pair[:2]})
    matrix = np.zeros((len(changes), len(weeks)))
    for k, (a, b, _) in enumerate(changes):
        matrix[k, weeks.index(a)], matrix[k, weeks.index(b)] = -1, 1
    levels = np.r_[0, np.linalg.lstsq(matrix[:, 1:], [c for *_, c in changes], rcond=None)[0]]
    found = sorted(((r.bucket.replace(tzinfo=timezone.utc) - START).days // 7, r.pairs, r.price_index) for r in market.market_price_index(db).collect())
    assert [r[:2] for r in found] == [(w, sum(w in c[:2] for c in changes)) for w in weeks]
    assert np.allclose([r[2] for r in found], 100 * np.exp(levels))


def test_weeks_without_a_link_have_no_level():
    assert market.week_levels([1, 2, 3, 4], [(1, 2, 2, 1.0), (3, 4, 1, 5.0)]) == {1: 0.0, 2: 0.5, 3: None, 4: None}


def test_ownership(db, sales):
    expected = []
    for asset in {s["asset_id"] for s in sales} - {None}:
        periods = []
        for s in sorted((s for s in sales if s["asset_id"] == asset), key=lambda s: (s["time"], s["id"])):
            if periods and periods[-1][0] == s["winner_account"]:
                periods[-1][2] += 1
            else:
                periods.append([s["winner_account"], s["time"], 1])
        ends = [start for _, start, _ in periods[1:]] + [None]
        expected += [(asset, k, owner, start, end, n) for k, ((owner, start, n), end) in enumerate(zip(periods, ends), 1)]
    utc = lambda t: t and t.replace(tzinfo=timezone.utc)
    found = [
        (r.asset_id, r.period, r.owner_account, utc(r.owned_from), utc(r.owned_to), r.purchases) for r in market.asset_ownership_history(db).collect()
    ]
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_runs_span_partitions(spark):
    rows = [(k // 500, k, None if k % 100 < 60 else k // 300) for k in range(1000)]
    found = {r.at: r.run for r in with_runs(spark.createDataFrame(rows, "key long, at long, value long").repartition(4), "key", ["at"], "value").collect()}
    run, last = 0, None
    for key, at, value in rows:
        run = 1 if last is None or last[0] != key else run + (value != last[1])
        last = key, value
        assert found[at] == run


def test_trait_rarity(spark):
    rng, rows = random.Random(3), []
    odd = [None, "{", "[]", '{"traits": 3}', '{"traits": [{"trait_type": "hat", "value": null}, 5, "x"]}']
    for k in range(200):
        traits = [{"trait_type": rng.choice(["hat", "eyes"]), "value": rng.choice(["red", "Red", 1, 2.5, True])} for _ in range(rng.randrange(4))]
        details = rng.choice(odd) if rng.random() < 0.2 else json.dumps({"name": "n", "traits": traits})
        rows.append({"id": k, "collection_id": rng.choice([1, 1, 1, 2, None]), "details": details})
    own = {}
    for r in rows:
        if r["collection_id"]:
            listed = json.loads(r["details"])["traits"] if (r["details"] or "").startswith('{"name') else []
            own[r["id"]] = r["collection_id"], {(t["trait_type"], t["value"] if isinstance(t["value"], str) else json.dumps(t["value"])) for t in listed}
    sizes, counts = Counter(c for c, _ in own.values()), Counter((c, t) for c, ts in own.values() for t in ts)
    score = {k: round(sum(sizes[c] / counts[c, t] for t in ts), 6) for k, (c, ts) in own.items()}
    found = market.asset_trait_rarity(Warehouse(assets=_table(spark, "nft_assets", rows))).collect()
    assert {r.asset_id for r in found} == set(own) and len(found) == len(own)
    for r in found:
        collection, traits = own[r.asset_id]
        assert (r.collection_id, r.trait_count) == (collection, len(traits)) and abs(r.rarity_score - score[r.asset_id]) < 2e-6
        assert r.rarity_rank == 1 + sum(score[k] > score[r.asset_id] + 1e-7 for k, (c, _) in own.items() if c == collection)


def test_cohorts(db, sales):
    months = defaultdict(list)
    for s in sales:
        if s["winner_account"]:
            months[s["winner_account"]].append((s["time"].month, s))
    first = {a: min(m for m, _ in own) for a, own in months.items()}
    found = market.buyer_cohort_retention(db).collect()
    for r in found:
        cohort = [a for a in first if first[a] == r.cohort.month]
        bought = [s for a in cohort for m, s in months[a] if m == r.cohort.month + r.months_later]
        assert (r.cohort_size, r.buyers, r.purchases) == (len(cohort), len({s["winner_account"] for s in bought}), len(bought)) and bought
        assert r.retention == r.buyers / r.cohort_size
    assert sum(r.purchases for r in found) == sum(map(len, months.values()))
