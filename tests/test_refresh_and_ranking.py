"""Rollup refresh windows, real-time reads, global ranking and plan shape."""

import os
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from mintscope import jobs, schemas, sinks
from mintscope.operators import refresh
from mintscope.operators.ranking import global_row_number
from mintscope.plans import datasets, rollups
from mintscope.sources.warehouse import Warehouse, read_table


def _sales(spark, rows):
    return spark.createDataFrame(
        [(i, t, a, 1, None, None, Decimal(1), "ETH", p, 1, 1, 2, 2) for i, t, a, p in rows], schemas.SALES
    )


def test_window_misses_ten_day_late_sale_history_catches_it(spark, scratch):
    stored_rows = [(1, datetime(2022, 1, 1, 8), 5, 1.0), (2, datetime(2021, 12, 22, 8), 5, 2.0)]
    late = [(3, datetime(2021, 12, 22, 9), 5, 4.0), (4, datetime(2022, 1, 1, 9), 5, 3.0),
            (5, datetime(2021, 12, 31, 10), 5, 1.5), (6, datetime(2021, 12, 31, 11), 5, 2.5)]
    current = _sales(spark, stored_rows + late)
    for build, cols, start in (
        (rollups.collections_daily, rollups.COLLECTIONS_DAILY_COLUMNS, "2 days"),
        (rollups.assets_daily, rollups.ASSETS_DAILY_COLUMNS, None),
    ):
        path = f"{scratch}/{build.__name__}"
        sinks.write_rollup(build(_sales(spark, stored_rows)), path)
        lo, hi = refresh.refresh_window("2022-01-02T12:00:00", start, "1 day")
        refresh.refresh_stored_rollup(spark, path, current, build, cols, lo, hi)
        got = {r.bucket: r.volume for r in sinks.read_stored(spark, path, cols).collect()}
        if start is None:
            # Every bucket before 1 January is recomputed, however late its sale.
            assert got == {datetime(2021, 12, 22): 2, datetime(2021, 12, 31): 2}
        else:
            # Only 31 December lies in the window; the other days stay as stored.
            assert got == {datetime(2021, 12, 22): 1, datetime(2021, 12, 31): 2, datetime(2022, 1, 1): 1}


def test_emptied_and_changed_days(spark, scratch):
    day = [datetime(2021, 12, d, 8) for d in (1, 2, 3, 4)]
    build, cols = rollups.collections_daily, rollups.COLLECTIONS_DAILY_COLUMNS
    sinks.write_rollup(build(_sales(spark, [(i, t, 5, 1.0) for i, t in enumerate(day)])), f"{scratch}/rollup")
    # The first day lost its sale, the second and the fourth got one more; the fourth isn't named as changed.
    now = [(i, t, 5, 1.0) for i, t in enumerate(day)][1:] + [(7, day[1], 6, 1.0), (8, day[3], 6, 1.0)]
    sinks.write_sales(_sales(spark, now), f"{scratch}/nft_sales")
    changed = spark.createDataFrame([(datetime(2021, 12, 1),), (datetime(2021, 12, 2),)], "bucket timestamp")
    lo, hi = refresh.refresh_window("2022-01-02T12:00:00", None, "1 day")
    files = {d: os.listdir(f"{scratch}/rollup/bucket_date=2021-12-0{d}") for d in (3, 4)}
    refresh.refresh_stored_rollup(
        spark, f"{scratch}/rollup", spark.read.parquet(f"{scratch}/nft_sales"), build, cols, lo, hi, changed_days=changed
    )
    got = {r.bucket.day: r.volume for r in sinks.read_stored(spark, f"{scratch}/rollup", cols).collect()}
    assert got == {2: 2, 3: 1, 4: 1}
    assert files == {d: os.listdir(f"{scratch}/rollup/bucket_date=2021-12-0{d}") for d in (3, 4)}


def test_ranges_prune_days(spark, data_dir, scratch):
    db = jobs._db(spark, f"{data_dir}/sf0.001")
    sinks.write_sales(db.sales.drop("sale_date"), f"{scratch}/nft_sales")
    stored = Warehouse(read_table(spark, scratch, "nft_sales"), db.assets, db.collections, db.accounts)
    live = refresh.realtime_rollup(
        rollups.collections_daily(db.sales), stored.sales, rollups.collections_daily, "2021-12-01T00:00:00"
    )
    slugs = ["glow-lizards-genesis"]
    for frame in (
        live,
        datasets.popular_collections(stored),
        datasets.collection_comparison_series(stored, slugs, "2021-09-01", "2021-10-31"),
    ):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(sale_date" in plan


def test_realtime_read_adds_live_buckets(spark):
    stored = rollups.collections_daily(_sales(spark, [(1, datetime(2021, 12, 31, 8), 5, 1.0)]))
    current = _sales(spark, [(1, datetime(2021, 12, 31, 8), 5, 1.0), (2, datetime(2021, 12, 31, 9), 5, 1.0),
                             (3, datetime(2022, 1, 1, 9), 5, 1.0)])
    got = refresh.realtime_rollup(stored, current, rollups.collections_daily, "2022-01-01T00:00:00")
    assert sorted((r.bucket, r.volume) for r in got.collect()) == [
        (datetime(2021, 12, 31), 1), (datetime(2022, 1, 1), 1)
    ]


def test_global_row_number_matches_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1.0, 2.0, 3.5]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v double, n int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("n").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_row_number(df, order).collect()}
    want = {r.id: r.rank for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert got == want


def test_plans_push_filters_and_use_no_python(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    for name in ("most_sold_assets", "top_sales_with_images", "sales_per_week", "account_trade_summaries"):
        plan = jobs.__dict__[name](spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "GreaterThan(time," in plan, name
    top = jobs.top_sales_with_images(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
