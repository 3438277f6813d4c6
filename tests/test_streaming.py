"""Streams fed in several waves, restarted from their checkpoint, end equal to batch."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mintscope import jobs
from mintscope.operators import loads
from mintscope.operators.ingest import WarehouseStore, ingest_pages
from mintscope.plans import rollups
from mintscope.sources import event_pages as feed
from mintscope.streaming import ingest as ingest_stream
from mintscope.streaming import rollups as rollup_streams
from tests.reference import assert_same_rows, spark_rows
from tests.small_market import small_market


def _land(table, folder, name, mtime):
    """Write one Arrow table as a Parquet file with a given modification time."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path, coerce_timestamps="us")
    os.utime(path, (mtime, mtime))


def _sales_waves(spark, tables, parts=6):
    table = jobs._db(spark, tables).sales.drop("sale_date").toArrow()
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    return [table.take(pa.array(order[i::parts])) for i in range(parts)]


SPECS = {
    "collections_daily": (rollup_streams.COLLECTIONS_DAILY, rollups.collections_daily),
    "assets_daily": (rollup_streams.ASSETS_DAILY, rollups.assets_daily),
    "collection_traders_daily": (rollup_streams.COLLECTION_TRADERS_DAILY, rollups.collection_traders_daily),
}


@pytest.mark.parametrize("name", sorted(SPECS))
def test_rollup_stream_survives_restart(spark, data_dir, scratch, name):
    spec, build = SPECS[name]
    tables = f"{data_dir}/sf0.01"
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    chunks = _sales_waves(spark, tables)
    for i, chunk in enumerate(chunks[:3]):
        _land(chunk, source, f"part-{i}", 1_600_000_000 + i)
    rollup_streams.start_rollup_stream(spark, source, out, ckpt, spec, max_files_per_trigger=1).awaitTermination()
    for i, chunk in enumerate(chunks[3:], start=3):
        _land(chunk, source, f"part-{i}", 1_600_000_000 + i)
    rollup_streams.start_rollup_stream(spark, source, out, ckpt, spec, max_files_per_trigger=2).awaitTermination()
    got = rollup_streams.read_rollup(spark, out, spec)
    want = build(jobs._db(spark, tables).sales)
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_ingest_stream_equals_batch(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    pages = feed.read_event_pages(spark, f"{tables}/event_pages.parquet")
    arrow = pages.orderBy("page_id").toArrow()
    source = f"{scratch}/pages"
    half = arrow.num_rows // 2
    for i in range(half):
        _land(arrow.slice(i, 1), source, f"page-{i:05d}", 1_600_000_000 + i)

    streamed = WarehouseStore(spark, f"{scratch}/streamed", base=tables)
    ckpt = f"{scratch}/ckpt"
    ingest_stream.start_ingest_stream(spark, source, streamed, ckpt, max_files_per_trigger=3).awaitTermination()
    for i in range(half, arrow.num_rows):
        _land(arrow.slice(i, 1), source, f"page-{i:05d}", 1_600_000_000 + i)
    ingest_stream.start_ingest_stream(spark, source, streamed, ckpt, max_files_per_trigger=3).awaitTermination()

    batch = WarehouseStore(spark, f"{scratch}/batch", base=tables)
    ingest_pages(batch, pages)
    a, b = streamed.read(), batch.read()
    for name in ("accounts", "collections"):
        assert sorted(getattr(a, name).collect()) == sorted(getattr(b, name).collect())
    assert sorted(a.assets.collect()) == sorted(b.assets.collect())
    sa = loads.sales_by_natural_key(a.sales, a.collections, a.accounts)
    sb = loads.sales_by_natural_key(b.sales, b.collections, b.accounts)
    assert sorted(sa.collect()) == sorted(sb.collect())


def test_groups_with_null_keys_are_replaced(spark, scratch):
    spec = rollup_streams.COLLECTIONS_DAILY
    sales = small_market(spark).sales.withColumn("collection_id", F.lit(None).cast("bigint")).toArrow()
    for wave, rows in enumerate((sales.slice(0, 1), sales.slice(1, 2))):
        _land(rows, f"{scratch}/in", f"part-{wave}", 1_600_000_000 + wave)
    rollup_streams.start_rollup_stream(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", spec, max_files_per_trigger=1
    ).awaitTermination()
    assert [(r.collection_id, r.volume) for r in rollup_streams.read_rollup(spark, f"{scratch}/out", spec).collect()] == [(None, 3)]
