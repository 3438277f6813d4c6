"""Buying sessions from a stream in random order equal sessions worked out one purchase at a time."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from mintscope import schemas
from mintscope.streaming import sessions

START = datetime(2021, 9, 1, tzinfo=timezone.utc)


def _sales(spark, purchases):
    """Sales from (account, minute, asset, collection, price, symbol)."""
    columns = "winner_account bigint, minute double, asset_id bigint, collection_id bigint, total_price double, payment_symbol string"
    rows = spark.createDataFrame(purchases, columns).withColumn("id", F.monotonically_increasing_id())
    rows = rows.withColumn("time", F.timestamp_seconds(F.lit(START.timestamp()) + F.col("minute") * 60))
    have = set(rows.columns)
    return rows.select(
        *((F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SALES.fields)
    )


def _expected(purchases):
    found = []
    for account in {p[0] for p in purchases if p[0] is not None}:
        last = None
        for _, minute, asset, collection, price, symbol in sorted((p for p in purchases if p[0] == account), key=lambda p: p[1]):
            if last is None or minute - last > 30:
                found.append([account, minute, minute, 0, set(), set(), []])
            row, last = found[-1], minute
            row[2], row[3] = minute, row[3] + 1
            row[4] |= {asset} - {None}
            row[5] |= {collection} - {None}
            row[6] += [price] if symbol == "ETH" and price is not None else []
    return sorted((a, s, e, n, len(x), len(c), sum(eth) if eth else None) for a, s, e, n, x, c, eth in found)


def _stored(spark, path):
    rows = sessions.read_sessions(spark, path).withColumn("started", F.unix_seconds("started")).withColumn("ended", F.unix_seconds("ended")).collect()
    zero = START.timestamp()
    return sorted((r.account_id, (r.started - zero) / 60, (r.ended - zero) / 60, r.purchases, r.assets, r.collections, r.spent_eth) for r in rows)


def test_sessions_in_any_order_with_restart(spark, scratch):
    rng = random.Random(3)
    # Account 1 makes most purchases; prices are halves, so sums are exact.
    purchases = [
        (rng.choice([1, 1, 1, 2, 3, None]), float(rng.randrange(0, 6000, 5)), rng.choice([None, *range(9)]), rng.choice([None, 1, 2]),
         rng.choice([None, 0.5, 2.0]), rng.choice(["ETH", "ETH", "WETH", None]))
        for _ in range(400)
    ]
    for wave in range(4):
        _sales(spark, purchases[wave::4]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if wave % 2:
            sessions.start_sessions_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    assert _stored(spark, f"{scratch}/out") == _expected(purchases)


def test_late_purchase_joins_sessions_and_repeated_batch_changes_nothing(spark, scratch):
    first = [(7, 0.0, 1, 1, 1.0, "ETH"), (7, 60.0, 2, 1, 1.0, "DAI"), (7, 90.5, 3, 1, None, "ETH"), (8, 0.0, None, None, 1.0, "eth")]
    late = [(7, 30.0, 1, 2, 0.5, "ETH")]
    sessions.add_purchases(_sales(spark, first), scratch, 0)
    assert [r[:4] for r in _stored(spark, scratch)] == [(7, 0, 0, 1), (7, 60, 60, 1), (7, 90.5, 90.5, 1), (8, 0, 0, 1)]
    for _ in range(2):
        sessions.add_purchases(_sales(spark, late), scratch, 1)
        assert _stored(spark, scratch) == [(7, 0, 60, 3, 2, 2, 1.5), (7, 90.5, 90.5, 1, 1, 1, None), (8, 0, 0, 1, 0, 0, None)]


def test_no_sales(spark, scratch):
    assert _stored(spark, f"{scratch}/none") == []
    sessions.add_purchases(_sales(spark, []), scratch, 0)
    assert _stored(spark, scratch) == []
