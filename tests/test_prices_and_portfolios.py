"""Price percentiles, outliers, resale profits and portfolios against plain Python on a random market."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from mintscope.operators import refresh
from mintscope.plans import portfolios, prices
from mintscope.sources.warehouse import Warehouse
from tests.test_market import _sales, _table

AS_OF = datetime(2021, 7, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(11)
    rows = _sales(rng, 3000)
    for row in rows:
        if row["total_price"] and rng.random() < 0.05:
            row["total_price"] *= rng.choice([30, 1 / 64])
    return rows


@pytest.fixture(scope="module")
def assets():
    return [{"id": k, "collection_id": None if k == 9 else k % 4, "owner_id": k % 30 or None} for k in range(1, 60)]


@pytest.fixture(scope="module")
def db(spark, sales, assets):
    return Warehouse(
        _table(spark, "nft_sales", sales),
        assets=_table(spark, "nft_assets", assets),
        accounts=_table(spark, "nft_accounts", [{"id": i, "address": f"0x{i}"} for i in range(1, 25)]),
    )


def _priced(sales):
    return [s for s in sales if s["payment_symbol"] == "ETH" and s["total_price"] is not None and math.isfinite(s["total_price"])]


def _median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def _near(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, abs_tol=2e-6))


def _seconds(at):
    return int(at.timestamp())


def test_price_outliers(db, sales):
    days = defaultdict(list)
    for s in _priced(sales):
        days[s["collection_id"], s["time"].date()].append(s["total_price"])
    expected = {}
    for s in _priced(sales):
        before = [p for k in range(1, 8) for p in days.get((s["collection_id"], s["time"].date() - timedelta(days=k)), [])]
        if s["collection_id"] is not None and len(before) >= 10 and _median(before) > 0:
            ratio = s["total_price"] / _median(before)
            if ratio >= 10 or ratio <= 0.1:
                expected[s["id"]] = (len(before), _median(before), ratio)
    found = {r.id: (r.prior_sales, r.typical_price, r.ratio) for r in prices.price_outliers(db).collect()}
    assert len(expected) > 20 and found == expected


@pytest.mark.parametrize("size", [prices.SUMMARY_SIZE, 800])
def test_price_bands_from_stored_and_live_days(db, sales, monkeypatch, size):
    monkeypatch.setattr(prices, "SUMMARY_SIZE", size)
    cut = datetime(2021, 5, 11, tzinfo=timezone.utc)
    stored = prices.collection_prices_daily(db.sales.filter(F.col("time") < F.lit(cut)))
    daily = refresh.realtime_rollup(stored, db.sales, prices.collection_prices_daily, cut)
    groups = defaultdict(list)
    for s in _priced(sales):
        groups[s["time"].strftime("%Y-%m"), s["collection_id"]].append(s["total_price"])
        groups["all", s["collection_id"]].append(s["total_price"])
    monthly = prices.collection_price_bands(daily).withColumn("month", F.date_format("month", "yyyy-MM"))
    whole = prices.price_bands(daily, F.lit("all").alias("month"), "collection_id")
    rows = monthly.unionByName(whole).collect()
    assert {(r.month, r.collection_id): r.prices for r in rows} == {key: len(held) for key, held in groups.items()}
    for r in rows:
        held = sorted(groups[r.month, r.collection_id])
        for name, percent in {"p10": 10, "p25": 25, "p50": 50, "p75": 75, "p90": 90}.items():
            rank, slack = -(-percent * len(held) // 100), len(held) // 100
            assert held[max(rank - slack, 1) - 1] <= r[name] <= held[min(rank + slack, len(held)) - 1], (r, name)


def test_resale_profit(db, sales):
    moves = defaultdict(list)
    for s in _priced(sales):
        a, b = s["seller_account"], s["winner_account"]
        if s["asset_id"] is not None and a is not None and b is not None and a != b:
            moves[a, s["asset_id"]].append((s["time"], s["id"], True, s["total_price"]))
            moves[b, s["asset_id"]].append((s["time"], s["id"], False, s["total_price"]))
    pairs = defaultdict(list)
    for (account, asset), own in moves.items():
        own.sort()
        pairs[account] += [(asset, p[3], q[3]) for p, q in zip(own, own[1:]) if q[2] and not p[2]]
    expected = {account: own for account, own in pairs.items() if own}
    found = {r.account_id: r for r in portfolios.account_resale_profit(db).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    for account, own in expected.items():
        r, cost, revenue = found[account], sum(p for _, p, _ in own), sum(q for _, _, q in own)
        assert (r.resales, r.assets, r.profitable_resales) == (len(own), len({a for a, _, _ in own}), sum(q > p for _, p, q in own))
        assert r.address == (f"0x{account}" if account < 25 else None)
        assert _near(r.cost_eth, cost) and _near(r.revenue_eth, revenue) and _near(r.profit_eth, revenue - cost)


def test_portfolios(db, sales, assets):
    last, recent = {}, defaultdict(list)
    for s in sorted(sales, key=lambda s: (s["time"], s["id"])):
        last[s["asset_id"]] = s
    for s in _priced(sales):
        if s["time"] > AS_OF - timedelta(days=30):
            recent[s["collection_id"]].append(s["total_price"])
    held = defaultdict(list)
    for asset in assets:
        sale, prices_now = last.get(asset["id"]), recent.get(asset["collection_id"])
        value = _median(prices_now) if prices_now and asset["collection_id"] is not None else None
        cost = sale["total_price"] if sale and _priced([sale]) else None
        held[sale["winner_account"] if sale else asset["owner_id"]].append((cost, value))
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    found = {r.account_id: r for r in portfolios.account_portfolios(db, AS_OF).collect()}
    assert found.keys() == {a for a in held if a is not None and a < 25}
    for account, r in found.items():
        own = held[account]
        assert r.assets == len(own)
        assert _near(r.cost_eth, total([c for c, _ in own])) and _near(r.value_eth, total([v for _, v in own]))
        assert _near(r.gain_eth, total([v - c if None not in (v, c) else None for c, v in own]))
