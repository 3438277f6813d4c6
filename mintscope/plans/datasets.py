"""Datasets behind the dashboards.

The two published datasets join a rollup to its labels and add an image
link; the comparison dashboard reads the traders rollups, the popular
collections list and collection profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintscope.functions.jsontext import json_text
from mintscope.functions.links import image_link
from mintscope.functions.timebucket import time_bucket, to_utc_timestamp_literal, width_micros
from mintscope.plans import sqltext
from mintscope.plans.analytics import collection_slug
from mintscope.plans.common import paid_in, time_before, time_within
from mintscope.plans.rollups import (
    assets_daily,
    collection_traders,
    collections_daily_all_symbols,
)
from mintscope.sources.warehouse import Warehouse

COLLECTIONS_VIEW_COLUMNS = [
    "bucket",
    "slug",
    "mean_price",
    "median_price",
    "volume",
    "volume_eth",
    "most_expensive_nft_id",
    "max_price",
    "nft_image",
]

ASSETS_VIEW_COLUMNS = [
    "bucket",
    "asset_id",
    "asset_name",
    "collection_slug",
    "mean_price",
    "median_price",
    "volume",
    "volume_eth",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "nft_image",
]


def collections_daily_view(db: Warehouse, rollup: DataFrame | None = None) -> DataFrame:
    """All-currency daily collection rollup with slug and a link to its priciest asset.

    Rows without a matching collection or most expensive asset are dropped.
    """
    rollup = collections_daily_all_symbols(db.sales) if rollup is None else rollup
    c = db.collections.select(F.col("id").alias("collection_id"), "slug")
    a = db.assets.select(
        F.col("id").alias("most_expensive_nft_id"), F.col("url").alias("_url"), "img_url"
    )
    return (
        rollup.join(c, "collection_id")
        .join(a, "most_expensive_nft_id")
        .withColumn("nft_image", image_link(F.col("_url"), F.col("img_url")))
        .select(*COLLECTIONS_VIEW_COLUMNS)
    )


def assets_daily_view(db: Warehouse, rollup: DataFrame | None = None) -> DataFrame:
    """Daily ETH asset candles with asset name, collection slug and image link."""
    rollup = assets_daily(db.sales) if rollup is None else rollup
    c = db.collections.select(
        F.col("id").alias("collection_id"), F.col("slug").alias("collection_slug")
    )
    a = db.assets.select(
        F.col("id").alias("asset_id"),
        F.col("name").alias("asset_name"),
        F.col("url").alias("_url"),
        "img_url",
    )
    return (
        rollup.join(c, "collection_id")
        .join(a, "asset_id")
        .withColumn("nft_image", image_link(F.col("_url"), F.col("img_url")))
        .select(*ASSETS_VIEW_COLUMNS)
    )


def dataset_row_count(view: DataFrame, by: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """The dashboards' declared metric: row count of a dataset per time column."""
    return view.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def _day_literal(day) -> Column:
    return to_utc_timestamp_literal(f"{day}T00:00:00" if isinstance(day, str) else day)


def collection_comparison_series(
    db: Warehouse, slugs, start, end, grain: str = "daily"
) -> DataFrame:
    """Traders rollup rows of the given collections with ``start <= bucket <= end``.

    ``grain`` is ``'daily'`` or ``'weekly'``; a week starting before
    ``start`` is left out.  Columns keep the dashboard's labels.
    """
    width = {"daily": "1 day", "weekly": "1 week"}[grain]
    lo, hi = _day_literal(start), _day_literal(end)
    wanted = db.collections.filter(F.col("slug").isin(*slugs)).select(
        F.col("id").alias("collection_id"), "slug"
    )
    # A bucket in [lo, hi] only holds sales with lo <= time < hi + width.
    end = F.timestamp_micros(F.unix_micros(hi) + width_micros(width))
    sales = time_within(db.sales, lo, end).join(wanted.select("collection_id"), "collection_id", "left_semi")
    return (
        collection_traders(sales, width)
        .filter(F.col("bucket").between(lo, hi))
        .join(wanted, "collection_id")
        .select(
            "bucket",
            "slug",
            F.col("volume").alias("volume (count)"),
            F.col("volume_eth").alias("volume (ETH)"),
            F.col("max_price").alias("max price"),
            F.col("median_price").alias("median price"),
            "seller_count",
            "winner_count",
        )
        .orderBy("bucket", "slug")
    )


def most_expensive_items(db: Warehouse, slug=None, end="2021-10-31", k: int = 5) -> DataFrame:
    """A collection's priciest ETH sales up to midnight at the start of ``end``.

    Grouped by (asset, time); ties go to the lower asset id, then the
    earlier time.
    """
    slug = collection_slug(db) if slug is None else F.lit(slug)
    wanted = db.collections.filter(F.col("slug") == slug).select(
        F.col("id").alias("collection_id")
    )
    ids = db.assets.select(F.col("id").alias("asset_id"))
    top = (
        paid_in(time_before(db.sales, _day_literal(end), inclusive=True), "ETH")
        .join(wanted, "collection_id", "left_semi")
        .join(ids, "asset_id", "left_semi")
        .groupBy("asset_id", "time")
        .agg(F.max("total_price").alias("price"))
        .orderBy(F.col("price").desc_nulls_last(), F.col("asset_id"), F.col("time"))
        .limit(k)
    )
    a = db.assets.select(F.col("id").alias("asset_id"), "img_url", "name")
    return (
        F.broadcast(top)
        .join(a, "asset_id")
        .orderBy(F.col("price").desc_nulls_last(), F.col("asset_id"), F.col("time"))
        .select("img_url", "name", "price", F.col("time").alias("sold"))
    )


def popular_collections(
    db: Warehouse, start="2021-09-01", end="2021-10-31", k: int = 30
) -> DataFrame:
    """The k collections with the most ETH sales in ``[start, end]`` by daily bucket.

    Always ranked from the daily traders rollup, whatever grain is shown.
    """
    lo, hi = _day_literal(start), _day_literal(end)
    sales = time_within(db.sales, lo, F.timestamp_micros(F.unix_micros(hi) + width_micros("1 day")))
    daily = (
        paid_in(sales, "ETH")
        .groupBy(time_bucket("1 day", "time").alias("bucket"), "collection_id")
        .agg(F.count(F.lit(1)).alias("volume"))
        .filter(F.col("bucket").between(lo, hi))
    )
    c = db.collections.select(F.col("id").alias("collection_id"), "slug")
    order = [F.col("total").desc(), F.col("collection_id").asc()]
    top = (
        daily.join(c, "collection_id")
        .groupBy("collection_id", "slug")
        .agg(F.sum("volume").alias("total"))
        .orderBy(*order)
        .limit(k)
    )
    # At most k rows: numbering them in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "slug"
    ).orderBy("rank")


PROFILE_FIELDS = [
    ("image_url", "image_url"),
    ("discord_url", "discord_url"),
    ("created_date", "created_date"),
    ("web_url", "external_url"),
    ("twitter_user", "twitter_username"),
]


def collection_profiles(db: Warehouse, slugs=None) -> DataFrame:
    """Profile fields of the requested collections from their details JSON.

    Rows follow the order of ``slugs``.
    """
    if slugs is None:
        slugs = [collection_slug(db, 1), collection_slug(db, 2)]
    wanted = F.array(*[s if isinstance(s, Column) else F.lit(s) for s in slugs])
    return (
        db.collections.filter(F.col("slug").isin(*slugs))
        .select(
            "name",
            "url",
            *[json_text("details", key).alias(out) for out, key in PROFILE_FIELDS],
            "slug",
            F.array_position(wanted, F.col("slug")).alias("_pos"),
        )
        .orderBy("_pos", "name")
        .drop("_pos")
    )


COLLECTIONS_DAILY_VIEW_SQL = f"""
WITH r AS (
  SELECT collection_id, {sqltext.DAY} AS bucket, avg(total_price) AS mean_price,
         quantile_disc(total_price, 0.5) AS median_price, count(*) AS volume,
         sum(total_price) AS volume_eth,
         last(asset_id ORDER BY total_price, id, time) FILTER (WHERE total_price IS NOT NULL)
             AS most_expensive_nft_id,
         max(total_price) AS max_price
  FROM nft_sales GROUP BY ALL)
SELECT bucket, slug, mean_price, median_price, volume, volume_eth, most_expensive_nft_id,
       max_price, '<a href="' || a.url || '"><img src=' || a.img_url || ' height=150></a>' AS nft_image
FROM r JOIN nft_collections c ON c.id = r.collection_id JOIN nft_assets a ON a.id = r.most_expensive_nft_id
"""

ASSETS_DAILY_VIEW_SQL = f"""
WITH r AS (
  SELECT {sqltext.DAY} AS bucket, asset_id, collection_id, avg(total_price) AS mean_price,
         quantile_disc(total_price, 0.5) AS median_price, count(*) AS volume,
         sum(total_price) AS volume_eth,
         first(total_price ORDER BY time, id) AS open_price, max(total_price) AS high_price,
         min(total_price) AS low_price, last(total_price ORDER BY time, id) AS close_price
  FROM nft_sales WHERE payment_symbol = 'ETH' GROUP BY ALL HAVING count(*) > 1)
SELECT bucket, asset_id, a.name AS asset_name, c.slug AS collection_slug, mean_price,
       median_price, volume, volume_eth, open_price, high_price, low_price, close_price,
       '<a href="' || a.url || '"><img src=' || a.img_url || ' height=150></a>' AS nft_image
FROM r JOIN nft_collections c ON c.id = r.collection_id JOIN nft_assets a ON a.id = r.asset_id
"""

COLLECTIONS_VIEW_DAILY_COUNTS_SQL = f"""
WITH v AS ({COLLECTIONS_DAILY_VIEW_SQL})
SELECT bucket, count(*) AS count FROM v GROUP BY bucket
"""

ASSETS_VIEW_DAILY_COUNTS_SQL = f"""
WITH v AS ({ASSETS_DAILY_VIEW_SQL})
SELECT bucket, count(*) AS count FROM v GROUP BY bucket
"""

MOST_EXPENSIVE_ITEMS_SQL = f"""
WITH top AS (
  SELECT s.asset_id, s.time, max(total_price) AS price
  FROM nft_sales s JOIN nft_assets a ON a.id = s.asset_id
  WHERE s.collection_id = (SELECT id FROM nft_collections WHERE slug = (SELECT slug FROM nft_collections WHERE id = 1))
    AND payment_symbol = 'ETH' AND time <= {sqltext.ts('2021-10-31 00:00:00')}
  GROUP BY s.asset_id, s.time)
SELECT a.img_url, a.name, price, time AS sold
FROM top JOIN nft_assets a ON a.id = top.asset_id
ORDER BY price DESC NULLS LAST, asset_id, time LIMIT 5
"""

POPULAR_COLLECTIONS_SQL = f"""
WITH daily AS (
  SELECT collection_id, {sqltext.DAY} AS bucket, count(*) AS volume
  FROM nft_sales WHERE payment_symbol = 'ETH' GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY sum(volume) DESC, d.collection_id))::INTEGER AS rank, slug
FROM daily d JOIN nft_collections c ON c.id = d.collection_id
WHERE bucket BETWEEN TIMESTAMP '2021-09-01 00:00:00' AND TIMESTAMP '2021-10-31 00:00:00'
GROUP BY d.collection_id, slug ORDER BY rank LIMIT 30
"""

COLLECTION_PROFILES_SQL = """
SELECT name, url, details::JSON->>'image_url' AS image_url,
       details::JSON->>'discord_url' AS discord_url,
       details::JSON->>'created_date' AS created_date,
       details::JSON->>'external_url' AS web_url,
       details::JSON->>'twitter_username' AS twitter_user, slug
FROM nft_collections
WHERE slug IN ((SELECT slug FROM nft_collections WHERE id = 1), (SELECT slug FROM nft_collections WHERE id = 2))
ORDER BY CASE WHEN slug = (SELECT slug FROM nft_collections WHERE id = 1) THEN 0 ELSE 1 END
"""

COLLECTION_COMPARISON_SERIES_SQL = f"""
SELECT {sqltext.DAY} AS bucket, c.slug, count(*) AS "volume (count)",
       sum(total_price) AS "volume (ETH)", max(total_price) AS "max price",
       quantile_disc(total_price, 0.5) AS "median price",
       count(DISTINCT seller_account) AS seller_count, count(DISTINCT winner_account) AS winner_count
FROM nft_sales s JOIN nft_collections c ON c.id = s.collection_id
WHERE payment_symbol = 'ETH'
  AND c.slug IN ((SELECT slug FROM nft_collections WHERE id = 1), (SELECT slug FROM nft_collections WHERE id = 2))
  AND time >= {sqltext.ts('2021-09-01 00:00:00')} AND time < {sqltext.ts('2021-11-01 00:00:00')}
GROUP BY ALL ORDER BY bucket, c.slug
"""
