"""Published datasets and the nightly run against building every dataset from all sales."""

import pytest
from pyspark.sql import functions as F

from mintscope import jobs
from mintscope.operators import nightly
from mintscope.operators.ingest import WarehouseStore, ingest_pages
from mintscope.operators.published import DATASETS


def _plain(rows):
    """Rows without sketches and the last digits of sums, which depend on the order of their input."""
    short = [F.round(name, 9).alias(name) if kind == "double" else name for name, kind in rows.dtypes if kind != "binary"]
    return sorted(map(str, rows.select(*short).collect()))


def test_rebuild_replaces_what_was_published(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    first = {r.dataset: r.rows for r in jobs.rollups_full_rebuild(spark, tables).collect()}
    assert list(first) == list(DATASETS)
    published = jobs.published_datasets(spark, tables)
    for name in DATASETS:
        assert first[name] == published.read(name).count() == getattr(jobs, name)(spark, tables).count(), name
    published.publish("collections_daily_view", published.read("collections_daily_view").limit(3))
    assert published.read("collections_daily_view").count() == 3
    assert published.read("assets_daily_view").count() == first["assets_daily_view"]


def test_time_ranges_dont_hinder_each_other(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    pages, cut = jobs._pages(spark, tables), "2021-12-31T00:00:00"
    store = WarehouseStore(spark, f"{scratch}/warehouse", base=tables)
    late = ingest_pages(store, pages, start=cut)
    assert late.count() > 0 and late.filter(F.col("time") < "2021-12-31").isEmpty()
    assert ingest_pages(store, pages, start=cut).isEmpty()
    early = ingest_pages(store, pages, end=cut)
    assert early.count() > 0 and early.filter(F.col("time") > "2021-12-31").isEmpty()
    whole = ingest_pages(WarehouseStore(spark, f"{scratch}/whole", base=tables), pages)
    found = {(r.id, r.time) for r in late.collect()} | {(r.id, r.time) for r in early.collect()}
    assert {(r.id, r.time) for r in whole.collect()} <= found
