"""Runnable jobs: each reads the warehouse under ``tables_dir`` and returns a
DataFrame.  Jobs that store results write them under a new run folder in the
session's shared checkpoint folder and return what was stored.

``tables_dir`` holds the tables as ``<name>.parquet`` files or ``<name>``
folders: ``nft_sales``, ``nft_assets``, ``nft_collections``,
``nft_accounts`` and ``event_pages``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope import sinks
from mintscope.functions.timebucket import day_bucket
from mintscope.operators import constraints, loads
from mintscope.operators import refresh as refresh_ops
from mintscope.operators.bulk_load import load_exports
from mintscope.operators.components import trade_network_components as _components
from mintscope.operators.ingest import TimeRange, WarehouseStore, backfill, ingest_pages, recover_sales
from mintscope.operators.nightly import nightly_update, rebuild
from mintscope.operators.published import PublishedDatasets
from mintscope.plans import analytics, datasets, market, portfolios, prices, reports, rollups
from mintscope.plans import forecast as _forecast
from mintscope.plans import holding as _holding
from mintscope.plans import pricing as _pricing
from mintscope.plans.common import DEFAULT_AS_OF, time_within
from mintscope.session import configure, lasting_dir, new_run_dir, path_kind
from mintscope.sources import event_pages as feed
from mintscope.sources.csv_exports import load_csv_tables
from mintscope.sources.warehouse import read_table, read_warehouse
from mintscope.streaming import ingest as ingest_stream
from mintscope.streaming import rollups as rollup_streams
from mintscope.streaming import sessions as session_stream


def _db(spark: SparkSession, tables_dir: str):
    configure(spark)
    return read_warehouse(spark, tables_dir)


# ---------------------------------------------------------------- analytical queries


def count_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.count_assets(_db(spark, tables_dir))


def count_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.count_collections(_db(spark, tables_dir))


def count_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.count_accounts(_db(spark, tables_dir))


def sales_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_extent(_db(spark, tables_dir))


def sales_by_payment_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_by_payment_symbol(_db(spark, tables_dir))


def most_sold_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.most_sold_assets(_db(spark, tables_dir))


def collection_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_daily_volume(_db(spark, tables_dir))


def most_traded_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.most_traded_collections(_db(spark, tables_dir))


def top_collections_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_collections_daily_volume(_db(spark, tables_dir))


def sales_per_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_per_15min(_db(spark, tables_dir))


def sales_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_per_week(_db(spark, tables_dir))


def weekly_most_expensive_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_most_expensive_asset(_db(spark, tables_dir))


def top_asset_daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_asset_daily_close(_db(spark, tables_dir))


def collection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_totals(_db(spark, tables_dir))


def collection_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_daily_count(_db(spark, tables_dir))


def compare_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.compare_daily_count(_db(spark, tables_dir))


def collection_daily_eth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_daily_eth(_db(spark, tables_dir))


def compare_daily_eth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.compare_daily_eth(_db(spark, tables_dir))


def collection_mean_vs_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_mean_vs_median(_db(spark, tables_dir))


def top_sales_with_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_sales_with_images(_db(spark, tables_dir))


def top_asset_intraday_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_asset_intraday_prices(_db(spark, tables_dir))


def weekly_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_ohlcv(_db(spark, tables_dir))


def biggest_intraday_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.biggest_intraday_moves(_db(spark, tables_dir))


def account_trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.account_trade_summary(_db(spark, tables_dir))


def collection_top_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_top_sales(_db(spark, tables_dir))


# ---------------------------------------------------------------- reports


def account_trade_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_trade_summaries(_db(spark, tables_dir))


def collection_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.collection_leaderboard(_db(spark, tables_dir))


def weekly_volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_volume_by_symbol(_db(spark, tables_dir))


def self_trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.self_trade_summary(_db(spark, tables_dir))


# ---------------------------------------------------------------- stored rollups


def _stored(spark: SparkSession, name: str, rollup: DataFrame, columns: list[str]) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    sinks.write_rollup(rollup, path)
    return sinks.read_stored(spark, path, columns, rollup.schema)


def collections_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ETH daily collection rollup by bucket day and return it."""
    db = _db(spark, tables_dir)
    return _stored(
        spark, "collections_daily", rollups.collections_daily(db.sales),
        rollups.COLLECTIONS_DAILY_COLUMNS,
    )


def collections_daily_all_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the all-currency daily collection rollup by bucket day and return it."""
    db = _db(spark, tables_dir)
    return _stored(
        spark, "collections_daily_all_symbols",
        rollups.collections_daily_all_symbols(db.sales), rollups.COLLECTIONS_DAILY_COLUMNS,
    )


def assets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily ETH asset candles by bucket day and return them."""
    db = _db(spark, tables_dir)
    return _stored(
        spark, "assets_daily", rollups.assets_daily(db.sales), rollups.ASSETS_DAILY_COLUMNS
    )


def collection_traders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily traders rollup with its sketches and return its columns."""
    db = _db(spark, tables_dir)
    return _stored(
        spark, "collection_traders_daily",
        rollups.collection_traders_daily(db.sales, keep_sketches=True), rollups.TRADERS_COLUMNS,
    )


def collection_traders_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the weekly traders rollup with its sketches and return its columns."""
    db = _db(spark, tables_dir)
    return _stored(
        spark, "collection_traders_weekly",
        rollups.collection_traders_weekly(db.sales, keep_sketches=True), rollups.TRADERS_COLUMNS,
    )


# ---------------------------------------------------------------- dashboard datasets


def published_datasets(spark: SparkSession, tables_dir: str) -> PublishedDatasets:
    """Where jobs publish the datasets of the tables under ``tables_dir``, at every run the same place."""
    return PublishedDatasets(spark, lasting_dir(spark, "published", tables_dir))


def collections_daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the collections dashboard dataset and return it."""
    db = _db(spark, tables_dir)
    return published_datasets(spark, tables_dir).publish("collections_daily_view", datasets.collections_daily_view(db))


def assets_daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the assets dashboard dataset and return it."""
    db = _db(spark, tables_dir)
    return published_datasets(spark, tables_dir).publish("assets_daily_view", datasets.assets_daily_view(db))


def collections_view_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.dataset_row_count(datasets.collections_daily_view(_db(spark, tables_dir)))


def assets_view_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.dataset_row_count(datasets.assets_daily_view(_db(spark, tables_dir)))


def most_expensive_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.most_expensive_items(_db(spark, tables_dir))


def popular_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.popular_collections(_db(spark, tables_dir))


def collection_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.collection_profiles(_db(spark, tables_dir))


# ---------------------------------------------------------------- feed and ingest


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "event_pages")


def event_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that must be rejected whole, with the reason."""
    return feed.validate_pages(_pages(spark, tables_dir))


def stage_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the valid landed pages."""
    return feed.stage_sale_events(_pages(spark, tables_dir))


def backfill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.backfill_progress(_pages(spark, tables_dir))


def feed_event_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_event_repeats(feed.stage_sale_events(_pages(spark, tables_dir)))


def price_scaling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.price_scaling_audit(_pages(spark, tables_dir))


def _run_store(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, WarehouseStore]:
    """A new run folder, and a warehouse in it that adds to the tables under ``tables_dir``."""
    configure(spark)
    run = new_run_dir(spark, name)
    return run, WarehouseStore(spark, f"{run}/warehouse", base=tables_dir)


def _one_batch(store: WarehouseStore, staged: DataFrame, upto: str) -> None:
    """Load all staged rows as one batch, stopping after table ``upto``."""
    staged = staged.checkpoint(eager=True)
    order = ["nft_accounts", "nft_collections", "nft_assets", "nft_sales"]
    for name in order[: order.index(upto) + 1]:
        db = store.read()
        if name == "nft_accounts":
            rows = loads.new_accounts(staged, db.accounts).checkpoint(eager=True)
            loads.check_accounts(rows, db.accounts)
        elif name == "nft_collections":
            rows = loads.new_collections(staged, db.collections).checkpoint(eager=True)
            loads.check_collections(rows, db.collections)
        elif name == "nft_assets":
            rows = loads.new_assets(staged, db).drop("added_page").checkpoint(eager=True)
        else:
            rows = loads.new_sales(staged, db, stored_days=loads.sale_days(staged)).checkpoint(eager=True)
        if not rows.isEmpty():
            store.append(name, rows)


def load_new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts table after loading the staged events as one batch."""
    store = _run_store(spark, tables_dir, "load_new_accounts")[1]
    db_accounts = store.table("nft_accounts")
    staged = feed.stage_sale_events(_pages(spark, tables_dir)).checkpoint(eager=True)
    rows = loads.new_accounts(staged, db_accounts).checkpoint(eager=True)
    loads.check_accounts(rows, db_accounts)
    if not rows.isEmpty():
        store.append("nft_accounts", rows)
    return store.table("nft_accounts")


def load_new_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections table after loading the staged events as one batch."""
    store = _run_store(spark, tables_dir, "load_new_collections")[1]
    stored = store.table("nft_collections")
    staged = feed.stage_sale_events(_pages(spark, tables_dir)).checkpoint(eager=True)
    rows = loads.new_collections(staged, stored).checkpoint(eager=True)
    loads.check_collections(rows, stored)
    if not rows.isEmpty():
        store.append("nft_collections", rows)
    return store.table("nft_collections")


def load_new_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets table (natural keys) after loading accounts, collections and assets."""
    store = _run_store(spark, tables_dir, "load_new_assets")[1]
    _one_batch(store, feed.stage_sale_events(_pages(spark, tables_dir)), "nft_assets")
    db = store.read()
    return loads.assets_by_natural_key(db.assets, db.collections, db.accounts)


def load_new_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales table (natural keys) after loading the staged events as one batch."""
    store = _run_store(spark, tables_dir, "load_new_sales")[1]
    _one_batch(store, feed.stage_sale_events(_pages(spark, tables_dir)), "nft_sales")
    db = store.read()
    return loads.sales_by_natural_key(db.sales, db.collections, db.accounts)


def _ingested(spark: SparkSession, tables_dir: str, name: str):
    store = _run_store(spark, tables_dir, name)[1]
    appended = ingest_pages(store, _pages(spark, tables_dir))
    return store, appended


def ingest_event_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales appended by ingesting the landed pages on top of the warehouse."""
    store, appended = _ingested(spark, tables_dir, "ingest_event_pages")
    db = store.read()
    return loads.sales_by_natural_key(appended, db.collections, db.accounts)


def recover_dropped_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the ingest of the landed pages dropped, appended now that their assets are stored."""
    store, _ = _ingested(spark, tables_dir, "recover_dropped_sales")
    found, db = recover_sales(store, _pages(spark, tables_dir)), store.read()
    return loads.sales_by_natural_key(found, db.collections, db.accounts)


#: The newest week first, then the week before it, then everything older, and the first once more.
BACKFILL = (
    TimeRange(start="2022-01-03T00:00:00"),
    TimeRange("2021-12-27T00:00:00", "2022-01-03T00:00:00"),
    TimeRange(end="2021-12-27T00:00:00"),
    TimeRange(start="2022-01-03T00:00:00"),
)


def backfill_time_ranges(spark: SparkSession, tables_dir: str, ranges: tuple[TimeRange, ...] = BACKFILL) -> DataFrame:
    """Load the landed pages in separate runs, each bounded in time; one row per run with what it added."""
    store = _run_store(spark, tables_dir, "backfill_time_ranges")[1]
    return backfill(store, _pages(spark, tables_dir), list(ranges))


def days_touched_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: sales an ingest run appended, ETH among them, and collections."""

    _, appended = _ingested(spark, tables_dir, "days_touched_by_feed")
    return appended.groupBy(day_bucket("time").alias("day")).agg(
        F.count(F.lit(1)).alias("new_sales"),
        F.count_if(F.col("payment_symbol") == "ETH").alias("new_eth_sales"),
        F.count_distinct("collection_id").alias("collections"),
    )


def warehouse_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.check_constraints(_db(spark, tables_dir))


# ---------------------------------------------------------------- rollup refresh


# As-of time of the refresh jobs: the feed reaches into January 2022.
REFRESH_AS_OF = "2022-01-02T12:00:00"


def _stored_then_ingested(spark: SparkSession, tables_dir: str, name: str, build, columns):
    """Store ``build`` over the given sales, then ingest the landed pages."""
    run, store = _run_store(spark, tables_dir, name)
    path = f"{run}/{name}"
    sinks.write_rollup(build(store.read().sales), path)
    appended = ingest_pages(store, _pages(spark, tables_dir))
    return store, path, appended


def refresh_collections_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily collection rollup after refreshing the recent window only."""
    store, path, _ = _stored_then_ingested(
        spark, tables_dir, "refresh_collections_daily", rollups.collections_daily,
        rollups.COLLECTIONS_DAILY_COLUMNS,
    )
    lo, hi = refresh_ops.refresh_window(REFRESH_AS_OF, "2 days", "1 day")
    refresh_ops.refresh_stored_rollup(
        spark, path, store.read().sales, rollups.collections_daily,
        rollups.COLLECTIONS_DAILY_COLUMNS, lo, hi,
    )
    return sinks.read_stored(
        spark, path, rollups.COLLECTIONS_DAILY_COLUMNS, rollups.collections_daily(store.read().sales).schema
    )


def refresh_assets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily asset candles after refreshing every bucket older than the end offset.

    Only days that received sales in this run are recomputed.
    """

    store, path, appended = _stored_then_ingested(
        spark, tables_dir, "refresh_assets_daily", rollups.assets_daily,
        rollups.ASSETS_DAILY_COLUMNS,
    )
    lo, hi = refresh_ops.refresh_window(REFRESH_AS_OF, None, "1 day")
    changed = appended.select(day_bucket("time").alias("bucket")).distinct()
    refresh_ops.refresh_stored_rollup(
        spark, path, store.read().sales, rollups.assets_daily,
        rollups.ASSETS_DAILY_COLUMNS, lo, hi, changed_days=changed,
    )
    return sinks.read_stored(
        spark, path, rollups.ASSETS_DAILY_COLUMNS, rollups.assets_daily(store.read().sales).schema
    )


def collections_daily_realtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily collection rollup before the cutoff plus live buckets after it."""
    store, path, _ = _stored_then_ingested(
        spark, tables_dir, "collections_daily_realtime", rollups.collections_daily,
        rollups.COLLECTIONS_DAILY_COLUMNS,
    )
    stored = sinks.read_stored(
        spark, path, rollups.COLLECTIONS_DAILY_COLUMNS, rollups.collections_daily(store.read().sales).schema
    )
    return refresh_ops.realtime_rollup(
        stored, store.read().sales, rollups.collections_daily, DEFAULT_AS_OF
    )


# ---------------------------------------------------------------- streams


def _source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream and the file-name filter for table ``name``.

    A table stored as a single ``<name>.parquet`` file streams its folder
    filtered to that file; a ``<name>.parquet`` or ``<name>`` folder streams whole.
    """
    root = tables_dir.rstrip("/")
    kind = path_kind(spark, f"{root}/{name}.parquet")
    if kind == "file":
        return root, f"{name}.parquet"
    return (f"{root}/{name}.parquet" if kind else f"{root}/{name}"), None


def _streamed(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, f"{spec.name}_stream")
    source, name_filter = _source(spark, tables_dir, "nft_sales")
    query = rollup_streams.start_rollup_stream(
        spark, source, f"{run}/{spec.name}", f"{run}/checkpoint", spec, file_filter=name_filter
    )
    query.awaitTermination()
    return rollup_streams.read_rollup(spark, f"{run}/{spec.name}", spec)


def collections_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily collection rollup maintained from the sales table read as a stream."""
    return _streamed(spark, tables_dir, rollup_streams.COLLECTIONS_DAILY)


def assets_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily asset candles maintained from the sales table read as a stream."""
    return _streamed(spark, tables_dir, rollup_streams.ASSETS_DAILY)


def collection_traders_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traders rollup maintained from the sales table read as a stream."""
    return _streamed(spark, tables_dir, rollup_streams.COLLECTION_TRADERS_DAILY)


def buying_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's purchases in sessions without a pause of over 30 minutes, from the sales table read as a stream."""
    configure(spark)
    run = new_run_dir(spark, "buying_sessions_stream")
    source, name_filter = _source(spark, tables_dir, "nft_sales")
    query = session_stream.start_sessions_stream(spark, source, f"{run}/sessions", f"{run}/checkpoint", file_filter=name_filter)
    query.awaitTermination()
    return session_stream.read_sessions(spark, f"{run}/sessions")


def ingest_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales appended by streaming the landed pages on top of the warehouse."""
    run, store = _run_store(spark, tables_dir, "ingest_event_stream")
    source, name_filter = _source(spark, tables_dir, "event_pages")
    query = ingest_stream.start_ingest_stream(
        spark, source, store, f"{run}/checkpoint", file_filter=name_filter
    )
    query.awaitTermination()
    db = store.read()
    return loads.sales_by_natural_key(store.added("nft_sales"), db.collections, db.accounts)


# ---------------------------------------------------------------- trading graph


def trade_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped into connected trading circles."""
    return _components(_db(spark, tables_dir).sales)


def collection_wash_trading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.collection_wash_trading(_db(spark, tables_dir))


# ---------------------------------------------------------------- market history


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_price_index(_db(spark, tables_dir))


def asset_ownership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.asset_ownership_history(_db(spark, tables_dir))


def asset_trait_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.asset_trait_rarity(_db(spark, tables_dir))


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.buyer_cohort_retention(_db(spark, tables_dir))


def account_resale_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolios.account_resale_profit(_db(spark, tables_dir))


def account_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolios.account_portfolios(_db(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_outliers(_db(spark, tables_dir))


def collection_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store price summaries of all finished days; monthly percentiles from them and the newest day's sales."""
    sales = _db(spark, tables_dir).sales
    newest = sales.agg(F.max(F.unix_seconds("time"))).first()[0] or 0
    today = datetime.fromtimestamp(newest - newest % 86_400, timezone.utc)
    stored = _stored(
        spark, "collection_prices_daily", prices.collection_prices_daily(time_within(sales, None, F.lit(today))),
        prices.COLLECTION_PRICES_COLUMNS,
    )
    return prices.collection_price_bands(refresh_ops.realtime_rollup(stored, sales, prices.collection_prices_daily, today))


# ---------------------------------------------------------------- estimates


def collection_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, ETH sale counts forecast for the seven days after the data."""
    return _forecast.collection_volume_forecast(_db(spark, tables_dir).sales)


def asset_price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ETH sales with the price a model learned from earlier sales."""
    return _pricing.asset_price_estimate(_db(spark, tables_dir).sales)


# ---------------------------------------------------------------- bulk load


def warehouse_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and write the four exports under ``tables_dir`` into a new warehouse.

    Exports stored as Parquet are read with the declared schemas; a folder
    of CSV exports is read with :func:`load_csv_tables`.
    """
    configure(spark)
    if all(path_kind(spark, f"{tables_dir}/{n}.parquet") for n in ("nft_accounts", "nft_sales")):
        exports = {name: read_table(spark, tables_dir, name) for name in ("nft_accounts", "nft_collections", "nft_assets", "nft_sales")}
    else:
        exports = load_csv_tables(spark, tables_dir)
    target = f"{new_run_dir(spark, 'warehouse_csv_load')}/warehouse"
    return load_exports(spark, exports, target)


def collection_comparison_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traders series of collections 1 and 2 for September and October 2021."""
    db = _db(spark, tables_dir)
    slugs = [analytics.collection_slug(db, 1), analytics.collection_slug(db, 2)]
    return datasets.collection_comparison_series(db, slugs, "2021-09-01", "2021-10-31", "daily")


def asset_holding_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and month: how long assets were held before each resale."""
    return _holding.asset_holding_periods(_db(spark, tables_dir).sales)


def rollups_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored rollup and dashboard dataset anew; rows written per dataset."""
    counts = rebuild(_db(spark, tables_dir), published_datasets(spark, tables_dir))
    return spark.createDataFrame(list(counts.items()), "dataset string, rows bigint")


def nightly_warehouse_update(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the landed pages and update all published datasets where that changed them.

    New rows and datasets go to ``store_dir``, which lasts from night to night; without it, each run starts anew.
    """
    configure(spark)
    root = store_dir or new_run_dir(spark, "nightly_warehouse_update")
    store = WarehouseStore(spark, f"{root}/warehouse", base=tables_dir)
    return nightly_update(store, PublishedDatasets(spark, f"{root}/published"), _pages(spark, tables_dir))
