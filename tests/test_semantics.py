"""Edge cases of buckets, ordered values, thresholds and filters, on small made-up rows."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from mintscope import schemas
from mintscope.functions.jsontext import json_text
from mintscope.functions.links import image_link
from mintscope.functions.timebucket import interval_before, time_bucket, to_utc_timestamp_literal
from mintscope.plans import rollups
from mintscope.sources.warehouse import Warehouse


def sale(i, t, asset=1, coll=1, sym="ETH", price=1.0, seller=1, winner=2):
    return (i, t, asset, coll, None, "0xc", Decimal(1), sym, price, seller, seller, winner, winner)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES)


def test_week_starts_monday(spark):
    df = spark.createDataFrame(
        [(datetime(2021, 10, 10, 23, 59, 59),), (datetime(2021, 10, 11, 0, 0),)], "t timestamp"
    )
    got = [r.b for r in df.select(time_bucket("1 week", "t").alias("b")).collect()]
    assert got == [datetime(2021, 10, 4), datetime(2021, 10, 11)]
    got = [r.b for r in df.select(time_bucket("15 minutes", "t").alias("b")).collect()]
    assert got == [datetime(2021, 10, 10, 23, 45), datetime(2021, 10, 11)]


def test_calendar_month_lookback(spark):
    row = spark.range(1).select(
        interval_before(to_utc_timestamp_literal("2021-03-31T00:00:00"), "1 month").alias("m"),
        interval_before(to_utc_timestamp_literal("2022-01-01T00:00:00"), "2 weeks").alias("w"),
    ).first()
    assert row.m == datetime(2021, 2, 28) and row.w == datetime(2021, 12, 18)


def test_open_close_ties_and_threshold(spark):
    t = datetime(2021, 5, 1, 12)
    rows = [
        sale(20, t, price=5.0), sale(10, t, price=3.0), sale(30, datetime(2021, 5, 1, 9), price=None),
        sale(40, datetime(2021, 5, 1, 13), asset=2, price=7.0),  # single sale: no candle
        sale(50, datetime(2021, 5, 1, 14), sym="WETH", price=9.0),
    ]
    got = rollups.assets_daily(frame(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.volume, r.open_price, r.close_price, r.high_price, r.low_price) == (3, None, 5.0, 5.0, 3.0)
    assert r.median_price == 3.0 and r.volume_eth == 8.0


def test_most_expensive_ties_and_symbols(spark):
    t = datetime(2021, 5, 1, 12)
    rows = [sale(1, t, asset=11, price=4.0), sale(2, t, asset=12, price=4.0), sale(3, t, asset=13, price=None),
            sale(4, t, asset=14, sym="WETH", price=8.0)]
    eth = rollups.collections_daily(frame(spark, rows)).first()
    assert (eth.volume, eth.most_expensive_nft_id, eth.max_price) == (3, 12, 4.0)
    every = rollups.collections_daily_all_symbols(frame(spark, rows)).first()
    assert (every.volume, every.most_expensive_nft_id) == (4, 14)


def test_image_link_and_json_text(spark):
    df = spark.createDataFrame(
        [("u", "i", '{"image_url": "x", "n": 1}'), ("u", None, '{"image_url": null}'), (None, "i", None)],
        "url string, img string, d string",
    )
    got = df.select(image_link(F.col("url"), F.col("img")).alias("h"), json_text("d", "image_url").alias("j"),
                    json_text("d", "n").alias("n")).collect()
    assert [(r.h, r.j, r.n) for r in got] == [
        ('<a href="u"><img src=i height=150></a>', "x", "1"), (None, None, None), (None, None, None)
    ]


def test_end_date_noon_counts_in_series_not_in_top_items(spark):
    from mintscope.plans import datasets

    noon = datetime(2021, 10, 31, 12)
    rows = [sale(1, noon, asset=1, price=9.0), sale(2, datetime(2021, 10, 30, 12), asset=1, price=2.0)]
    assets = spark.createDataFrame([(1, "a", 1, None, None, "u1", "i1", None, None)], schemas.ASSETS)
    colls = spark.createDataFrame([(1, "s", "n", "u", None)], schemas.COLLECTIONS)
    db = Warehouse(sales=frame(spark, rows), assets=assets, collections=colls)
    series = datasets.collection_comparison_series(db, ["s"], "2021-10-01", "2021-10-31")
    assert [r["volume (count)"] for r in series.collect()] == [1, 1]
    items = datasets.most_expensive_items(db, slug="s", end="2021-10-31").collect()
    assert [(r.price, r.sold) for r in items] == [(2.0, datetime(2021, 10, 30, 12))]
    weekly = datasets.collection_comparison_series(db, ["s"], "2021-10-25", "2021-10-31", "weekly")
    assert [(r.bucket, r["volume (count)"]) for r in weekly.collect()] == [(datetime(2021, 10, 25), 2)]


def test_partitions_are_utc_days_in_any_session_zone(spark, scratch, data_dir):
    from mintscope import sinks
    from mintscope.plans.common import recent
    from mintscope.sources.warehouse import read_table

    rows = [sale(1, datetime(2021, 10, 1, 3)), sale(2, datetime(2021, 9, 30, 23))]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(r[0], datetime(2021, 10, 1, 3, tzinfo=timezone.utc) if r[0] == 1 else datetime(2021, 9, 30, 23, tzinfo=timezone.utc)) + r[2:] for r in rows],
            schemas.SALES,
        )
        sinks.write_sales(df, f"{scratch}/nft_sales", mode="overwrite")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    import os

    assert sorted(d for d in os.listdir(f"{scratch}/nft_sales") if d.startswith("sale_date")) == [
        "sale_date=2021-09-30", "sale_date=2021-10-01"
    ]
    full = read_table(spark, f"{data_dir}/sf0.01", "nft_sales").drop("sale_date")
    sinks.write_sales(full, f"{scratch}/copy/nft_sales", mode="overwrite")
    stored = read_table(spark, f"{scratch}/copy", "nft_sales")
    pruned = recent(stored, "2022-01-01T00:00:00", "1 month")
    assert pruned.count() == recent(full, "2022-01-01T00:00:00", "1 month").count()
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan and ">= 2021-12-01)" in plan
