"""Batch ingest of landed feed pages into a warehouse folder.

The warehouse is a folder of Parquet tables: ``nft_accounts``,
``nft_collections``, ``nft_assets``, ``nft_sales`` (partitioned by UTC
day), ``quarantine`` (rejected pages with their reason),
``applied_pages`` (the ledger of loaded pages), ``asset_pages`` (the page
that brought each new asset) and ``touched_days`` (the days of appended sales).  A batch is
validated first; rejected pages load nothing.  The four tables are then
appended in order, dimensions before facts, each re-read after the write
before the next step uses it.  Parquet appends are not transactional
across tables, so recovery is replay: loading the same pages again appends
nothing that is already stored, and what an interrupted run left out.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope import schemas, sinks
from mintscope.functions.timebucket import to_utc_timestamp_literal, utc_date
from mintscope.operators import loads
from mintscope.operators.keys import check_new_keys
from mintscope.session import path_kind
from mintscope.sources import event_pages as feed
from mintscope.sources.warehouse import SALE_DATE, Warehouse, read_table

# Ledger of pages whose rows were loaded.
APPLIED = "applied_pages"
APPLIED_SCHEMA = "page_id bigint, fetched_at timestamp, range_start timestamp, range_end timestamp"
# Page that brought each new asset, written before the asset itself.
ASSET_PAGES = "asset_pages"
ASSET_PAGES_SCHEMA = "id bigint, added_page bigint, range_start timestamp, range_end timestamp"
# Days of the sales that each batch appended, written before the sales themselves.
TOUCHED = "touched_days"
TOUCHED_SCHEMA = "batch string, day date"


@dataclass(frozen=True)
class WarehouseStore:
    """A writable warehouse folder.

    With ``base``, tables also have the rows stored under that folder, which is only read.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self) -> Warehouse:
        return Warehouse(loader=self.table)

    def table(self, name: str) -> DataFrame:
        if self.base is None:
            return read_table(self.spark, self.root, name)
        stored = read_table(self.spark, self.base, name)
        return stored.unionByName(self.added(name).select(*stored.columns))

    def added(self, name: str) -> DataFrame:
        """The rows of a table that lie in ``root`` itself."""
        if path_kind(self.spark, self.path(name)):
            return read_table(self.spark, self.root, name)
        none = self.spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
        return none.withColumn(SALE_DATE, utc_date("time")) if name == "nft_sales" else none

    def append(self, name: str, rows: DataFrame) -> None:
        if name == "nft_sales":
            sinks.write_sales(rows, self.path(name), mode="append")
        else:
            sinks.write_table(rows, self.path(name), mode="append")


@dataclass(frozen=True)
class TimeRange:
    """Inclusive bounds on the time of the events to load; None is open."""

    start: str | None = None
    end: str | None = None

    def _bounds(self) -> dict[str, Column]:
        bounds = {"range_start": self.start, "range_end": self.end}
        return {
            name: (F.lit(None) if at is None else to_utc_timestamp_literal(at)).cast("timestamp")
            for name, at in bounds.items()
        }

    def mark(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bounds as columns."""
        return rows.withColumns(self._bounds())

    def of(self, ledger: DataFrame) -> DataFrame:
        """Rows of ``ledger`` that runs with these bounds wrote."""
        for name, bound in self._bounds().items():
            ledger = ledger.filter(F.col(name).eqNullSafe(bound))
        return ledger


def quarantine(store: WarehouseStore, pages: DataFrame, rejected: DataFrame) -> None:
    """Keep rejected pages whole, with their reason, beside the warehouse."""
    rows = pages.join(rejected, "page_id").select("page_id", "reason", "fetched_at", "http_status", "body")
    if path_kind(store.spark, store.path("quarantine")):
        held = store.spark.read.parquet(store.path("quarantine")).select("page_id")
        rows = rows.join(held, "page_id", "left_anti")
    if not rows.isEmpty():
        sinks.write_table(rows, store.path("quarantine"), mode="append")


def interrupted_assets(store: WarehouseStore, staged: DataFrame, db: Warehouse, within: TimeRange) -> DataFrame:
    """Stored assets that pages of ``staged`` brought in a run that ended before it noted them as applied.

    They count only from their own page on, as if they were new.
    """
    pages = staged.select(F.col("page_id").alias("added_page")).distinct()
    noted = within.of(store.spark.read.schema(ASSET_PAGES_SCHEMA).parquet(store.path(ASSET_PAGES))).join(pages, "added_page", "left_semi")
    first = noted.groupBy("id").agg(F.min("added_page").alias("added_page"))
    return db.assets.select("id", "collection_id").join(first, "id")


def append_sales(store: WarehouseStore, sales: DataFrame) -> None:
    """Store new sales, after noting their days for whoever keeps rollups of them."""
    if sales.isEmpty():
        return
    touched = sales.select(F.lit(uuid.uuid4().hex).alias("batch"), utc_date("time").alias("day")).distinct()
    sinks.write_table(touched.coalesce(1), store.path(TOUCHED), mode="append")
    store.append("nft_sales", sales)


def load_batch(store: WarehouseStore, staged: DataFrame, paged: bool, within: TimeRange = TimeRange()) -> DataFrame:
    """Append the staged rows' new accounts, collections, assets and sales.

    ``staged`` is read several times and should come from a checkpoint.
    Returns the appended sales (warehouse ids), read from a checkpoint so
    that it stays fixed once the tables have grown.
    """
    if staged.isEmpty():
        return store.spark.createDataFrame([], store.table("nft_sales").select(*loads.SALE_COLUMNS).schema)

    db = store.read()
    accounts = loads.new_accounts(staged, db.accounts, paged).checkpoint(eager=True)
    check_new_keys(accounts, db.accounts)
    if not accounts.isEmpty():
        store.append("nft_accounts", accounts)

    db = store.read()
    collections = loads.new_collections(staged, db.collections, paged).checkpoint(eager=True)
    check_new_keys(collections, db.collections)
    if not collections.isEmpty():
        store.append("nft_collections", collections)

    db = store.read()
    assets = loads.new_assets(staged, db, paged).checkpoint(eager=True)
    added = assets.select("id", "collection_id", "added_page")
    if paged and path_kind(store.spark, store.path(ASSET_PAGES)):
        added = added.unionByName(interrupted_assets(store, staged, db, within)).checkpoint(eager=True)
    if not assets.isEmpty():
        if paged:
            sinks.write_table(within.mark(assets.select("id", "added_page")), store.path(ASSET_PAGES), mode="append")
        store.append("nft_assets", assets.drop("added_page"))

    db = store.read()
    sales = loads.new_sales(staged, db, added, paged, stored_days=loads.sale_days(staged)).checkpoint(eager=True)
    append_sales(store, sales)
    return sales


def _seen_pages(store: WarehouseStore, within: TimeRange) -> DataFrame | None:
    """Pages that need no loading: rejected ones, and those that a run with the same bounds applied."""
    seen = []
    if path_kind(store.spark, store.path(APPLIED)):
        seen.append(within.of(store.spark.read.schema(APPLIED_SCHEMA).parquet(store.path(APPLIED))).select("page_id"))
    if path_kind(store.spark, store.path("quarantine")):
        seen.append(store.spark.read.parquet(store.path("quarantine")).select("page_id"))
    if not seen:
        return None
    return seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])


def ingest_pages(store: WarehouseStore, pages: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Validate pages, quarantine the rejected ones and load the rest in page order.

    Only events from ``start`` to ``end``, both inclusive, are loaded.  Pages apply as if one
    at a time in ascending ``page_id``, each seeing the tables left by the pages before it.
    Pages already quarantined, or applied by an earlier run with the same bounds, are
    skipped, so a replay changes nothing even where a later page stored an asset that an
    earlier page lacked.  Runs with different bounds don't hinder each other.
    Returns the appended sales.
    """
    return ingest_range(store, pages, TimeRange(start, end))[1]


def ingest_range(store: WarehouseStore, pages: DataFrame, within: TimeRange) -> tuple[DataFrame, DataFrame]:
    """:func:`ingest_pages` for one time range; the staged rows of the pages it applied, and the appended sales."""
    seen = _seen_pages(store, within)
    if seen is not None:
        pages = pages.join(seen, "page_id", "left_anti")
    pages = pages.checkpoint(eager=True)
    rejected = feed.validate_pages(pages).checkpoint(eager=True)
    if not rejected.isEmpty():
        quarantine(store, pages, rejected)
    staged = feed.stage_sale_events(pages, within.start, within.end, rejected).checkpoint(eager=True)
    appended = load_batch(store, staged, paged=True, within=within)
    applied = pages.join(rejected, "page_id", "left_anti").select("page_id", "fetched_at")
    if not applied.isEmpty():
        sinks.write_table(within.mark(applied), store.path(APPLIED), mode="append")
    return staged, appended


def recover_sales(store: WarehouseStore, pages: DataFrame) -> DataFrame:
    """Append the sales of ``pages`` that were dropped because their asset was stored only later.

    Applied pages are read again, but only for sales: the first staged row of each sale that isn't
    stored yet counts, if its asset is stored by now.  Returns the appended sales.
    """
    staged = feed.stage_sale_events(pages).checkpoint(eager=True)
    sales = loads.new_sales(staged, store.read(), paged=True, stored_days=loads.sale_days(staged)).checkpoint(eager=True)
    append_sales(store, sales)
    return sales


def backfill(store: WarehouseStore, pages: DataFrame, ranges: list[TimeRange]) -> DataFrame:
    """Ingest ``pages`` once for each of ``ranges``, in turn, and log what every run did.

    ``staged`` rows either were ``added``, had an ``unknown_asset`` when their page applied, or
    ``repeated`` a sale.  ``reached`` is the time of the oldest one.
    """
    log = []
    for number, within in enumerate(ranges, 1):
        staged, appended = ingest_range(store, pages, within)
        brought = store.spark.createDataFrame([], ASSET_PAGES_SCHEMA)
        if path_kind(store.spark, store.path(ASSET_PAGES)):
            brought = within.of(store.spark.read.schema(ASSET_PAGES_SCHEMA).parquet(store.path(ASSET_PAGES)))
        known = (
            store.table("nft_assets")
            .join(staged.select(F.col("asset_id").alias("id")).distinct(), "id", "left_semi")
            .join(brought.groupBy("id").agg(F.min("added_page").alias("added_page")), "id", "left")
            .select(F.col("id").alias("asset_id"), F.coalesce("added_page", F.lit(-(1 << 63))).alias("added_page"))
        )
        total = staged.join(known, "asset_id", "left").agg(
            F.count("*").alias("staged"),
            F.count_if(F.col("added_page").isNull() | (F.col("added_page") > F.col("page_id"))).alias("unknown"),
            F.min("event_time").alias("reached"),
        )
        row, added = total.first(), appended.count()
        log.append((number, within.start, within.end, row.staged, added, row.unknown, row.staged - added - row.unknown, row.reached))
    schema = (
        "run int, range_start string, range_end string, staged bigint, added bigint, "
        "unknown_asset bigint, repeated bigint, reached timestamp"
    )
    bounds = {name: F.to_timestamp(name) for name in ("range_start", "range_end")}
    return store.spark.createDataFrame(log, schema).withColumns(bounds)
