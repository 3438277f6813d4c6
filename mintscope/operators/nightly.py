"""The nightly run: new pages into the warehouse, then their days into the stored datasets.

Every ingest notes the days of its sales in the warehouse's ``touched_days`` before it appends them.
The update rewrites these days, and the weeks around them, in all datasets, and marks the
ingests as done in the same step that shows the new rows to readers.  If a run breaks off between
ingest and update, the next one finds the days still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.functions.timebucket import day_bucket, utc_date, week_bucket
from mintscope.operators.ingest import TOUCHED, TOUCHED_SCHEMA, WarehouseStore, ingest_pages
from mintscope.operators.published import DATASETS, PublishedDatasets, dataset_rows
from mintscope.session import path_kind
from mintscope.sources.warehouse import SALE_DATE, Warehouse

#: Datasets with one row per week; the others have one per day.
WEEKLY = ("collection_traders_weekly",)


def open_days(store: WarehouseStore, published: PublishedDatasets) -> DataFrame:
    """``(batch, day)`` of ingested sales that no committed update has covered."""
    path = store.path(TOUCHED)
    if path_kind(store.spark, path) is None:
        return store.spark.createDataFrame([], TOUCHED_SCHEMA)
    done = published.commits().filter(F.col("batch").isNotNull()).select("batch")
    return store.spark.read.schema(TOUCHED_SCHEMA).parquet(path).join(done, "batch", "left_anti")


def publish_all(store: WarehouseStore, published: PublishedDatasets) -> DataFrame:
    """Rewrite every dataset from the whole of the tables; ``(dataset, rows)`` for each."""
    covered = open_days(store, published).select("batch").distinct().checkpoint()
    counts = rebuild(store.read(), published, covered)
    return store.spark.createDataFrame(list(counts.items()), "dataset string, rows bigint")


def rebuild(db: Warehouse, published: PublishedDatasets, covered: DataFrame | None = None) -> dict[str, int]:
    """Write and commit all datasets from ``db``; the number of rows of each."""
    run, stored = published.new_run(), {}
    for name in DATASETS:
        published.write(run, name, dataset_rows(name, db, stored))
        stored[name] = published.written(run, name)
    counts = {name: rows.count() for name, rows in stored.items()}
    published.commit(run, batches=covered)
    return counts


def _sales_on(db: Warehouse, days: DataFrame) -> Warehouse:
    """``db`` with only the sales of ``days (day)``."""
    sales = db.sales
    if SALE_DATE not in sales.columns:
        sales = sales.withColumn(SALE_DATE, utc_date("time"))
    # One row per calendar day; joined on the partition column, it prunes the scan.
    few = F.broadcast(days.select(F.col("day").alias(SALE_DATE)).distinct())
    return Warehouse(sales.join(few, SALE_DATE, "left_semi"), loader=db.table)


def update_touched(store: WarehouseStore, published: PublishedDatasets) -> DataFrame:
    """Bring all datasets up to date on the days of newly ingested sales.

    One row per dataset and touched bucket: ``dataset``, ``bucket``, ``rows`` and ``sales``, what
    the dataset now has there.  No rows, and no new run, if nothing is open.
    """
    left = open_days(store, published).checkpoint()
    days = left.select("day").distinct().checkpoint()
    midnight = F.col("day").cast("timestamp")
    buckets = {
        name: days.select((week_bucket if name in WEEKLY else day_bucket)(midnight).alias("bucket")).distinct() for name in DATASETS
    }
    touched = None
    for name, own in buckets.items():
        own = own.select(F.lit(name).alias("dataset"), "bucket")
        touched = own if touched is None else touched.unionByName(own)
    if days.isEmpty():
        return touched.select("dataset", "bucket", F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("sales"))

    week = F.explode(F.sequence(F.lit(0), F.lit(6)))
    weeks = days.select(utc_date(week_bucket(midnight)).alias("monday")).distinct().select("monday", week.alias("k")).select(F.expr("date_add(monday, k)").alias("day"))
    db = store.read()
    daily, weekly = _sales_on(db, days), _sales_on(db, weeks)
    run, stored, sums = published.new_run(), {}, None
    for name in DATASETS:
        published.write(run, name, dataset_rows(name, weekly if name in WEEKLY else daily, stored))
        stored[name] = published.written(run, name)
        own = stored[name].groupBy("bucket").agg(F.count("*").alias("rows"), F.sum("volume").alias("sales")).withColumn("dataset", F.lit(name))
        sums = own if sums is None else sums.unionByName(own)
    published.commit(run, touched.select("dataset", utc_date("bucket").alias("day")), left.select("batch").distinct())
    zero = F.lit(0).cast("bigint")
    return touched.join(sums, ["dataset", "bucket"], "left").select(
        "dataset", "bucket", F.coalesce("rows", zero).alias("rows"), F.coalesce("sales", zero).alias("sales")
    )


def nightly_update(store: WarehouseStore, published: PublishedDatasets, pages: DataFrame) -> DataFrame:
    """Ingest ``pages``, then :func:`update_touched`.

    Datasets that were never published are first written in full from the tables as they are before the ingest.
    """
    if published.commits().isEmpty():
        publish_all(store, published)
    ingest_pages(store, pages)
    return update_touched(store, published)
