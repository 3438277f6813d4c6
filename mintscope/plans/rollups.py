"""Daily and weekly rollups of the sales table.

Each rollup is one grouped aggregate.  All aggregates are algebraic or
bounded-memory summaries (count, sum, max, ``max_by``/``min_by``, the
quantile summary and HyperLogLog sketches), so Spark combines them per
partition before the shuffle and a hot collection or asset costs no more
than a cold one.  Recomputing a bucket from its sales is always exact;
stored rollups are refreshed by recomputing buckets (see
``operators.refresh``), never by adding medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.functions.ordered import first_value, last_value, lower_median
from mintscope.functions.timebucket import time_bucket
from mintscope.plans import sqltext
from mintscope.plans.common import paid_in

COLLECTIONS_DAILY_COLUMNS = [
    "collection_id",
    "bucket",
    "mean_price",
    "median_price",
    "volume",
    "volume_eth",
    "most_expensive_nft_id",
    "max_price",
]

ASSETS_DAILY_COLUMNS = [
    "bucket",
    "asset_id",
    "collection_id",
    "mean_price",
    "median_price",
    "volume",
    "volume_eth",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
]

TRADERS_COLUMNS = [
    "bucket",
    "collection_id",
    "volume",
    "volume_eth",
    "max_price",
    "median_price",
    "seller_count",
    "winner_count",
]

# Sketch columns kept beside the traders rollup so that rows can be merged.
TRADERS_SKETCH_COLUMNS = ["seller_sketch", "winner_sketch"]

# log2 of the HyperLogLog register count: about 0.8% standard error.
HLL_LG_K = 14

price = "total_price"


def collection_day_aggregates() -> list:
    """Aggregates of one collection-day, in output order after the keys."""
    return [
        F.avg(price).alias("mean_price"),
        lower_median(price).alias("median_price"),
        F.count(F.lit(1)).alias("volume"),
        F.sum(price).alias("volume_eth"),
        last_value(F.col("asset_id"), price, F.col("id"), F.col("time")).alias(
            "most_expensive_nft_id"
        ),
        F.max(price).alias("max_price"),
    ]


def collections_daily(sales: DataFrame, symbol: str | None = "ETH") -> DataFrame:
    """Per collection and UTC day: mean, median, count, sum and top price.

    ``volume`` counts rows, NULL prices included; the price columns use
    non-NULL prices.  ``most_expensive_nft_id`` is the asset of the priciest
    sale, ties to the higher sale id and then the later time.  With
    ``symbol=None`` every currency is mixed in unconverted.
    """
    return (
        paid_in(sales, symbol)
        .groupBy("collection_id", time_bucket("1 day", "time").alias("bucket"))
        .agg(*collection_day_aggregates())
        .select(*COLLECTIONS_DAILY_COLUMNS)
    )


def collections_daily_all_symbols(sales: DataFrame) -> DataFrame:
    """:func:`collections_daily` over every currency, as dashboards store it."""
    return collections_daily(sales, symbol=None)


def asset_candle_aggregates() -> list:
    """Aggregates of one asset-day candle, in output order after the keys."""
    t, i = F.col("time"), F.col("id")
    return [
        F.avg(price).alias("mean_price"),
        lower_median(price).alias("median_price"),
        F.count(F.lit(1)).alias("volume"),
        F.sum(price).alias("volume_eth"),
        first_value(price, t, i).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        last_value(price, t, i).alias("close_price"),
    ]


def assets_daily(
    sales: DataFrame, symbol: str | None = "ETH", min_sales: int = 2
) -> DataFrame:
    """Daily candle per asset, kept for asset-days with at least ``min_sales`` rows.

    Open is the price of the earliest sale and close of the latest; at equal
    times the lower sale id opens and the higher one closes.
    """
    return (
        paid_in(sales, symbol)
        .groupBy(
            time_bucket("1 day", "time").alias("bucket"), "asset_id", "collection_id"
        )
        .agg(*asset_candle_aggregates())
        .filter(F.col("volume") >= min_sales)
        .select(*ASSETS_DAILY_COLUMNS)
    )


def traders_aggregates() -> list:
    """Aggregates of the traders rollup, sketches included."""
    return [
        F.count(F.lit(1)).alias("volume"),
        F.sum(price).alias("volume_eth"),
        F.max(price).alias("max_price"),
        lower_median(price).alias("median_price"),
        F.hll_sketch_agg("seller_account", HLL_LG_K).alias("seller_sketch"),
        F.hll_sketch_agg("winner_account", HLL_LG_K).alias("winner_sketch"),
    ]


def with_trader_counts(rollup: DataFrame) -> DataFrame:
    """Add distinct-count estimates read from the stored sketches."""
    return rollup.withColumn(
        "seller_count", F.hll_sketch_estimate("seller_sketch")
    ).withColumn("winner_count", F.hll_sketch_estimate("winner_sketch"))


def collection_traders(
    sales: DataFrame,
    width: str = "1 day",
    symbol: str | None = "ETH",
    keep_sketches: bool = False,
) -> DataFrame:
    """Per bucket and collection: counts, volume, top and median price and
    approximate distinct sellers and winners.

    The sketches are mergeable: daily rows of one week union into the weekly
    distinct count with ``hll_union_agg``.
    """
    out = with_trader_counts(
        paid_in(sales, symbol)
        .groupBy(time_bucket(width, "time").alias("bucket"), "collection_id")
        .agg(*traders_aggregates())
    )
    extra = TRADERS_SKETCH_COLUMNS if keep_sketches else []
    return out.select(*TRADERS_COLUMNS, *extra)


def collection_traders_daily(sales: DataFrame, keep_sketches: bool = False) -> DataFrame:
    """Daily traders rollup over ETH sales."""
    return collection_traders(sales, "1 day", keep_sketches=keep_sketches)


def collection_traders_weekly(sales: DataFrame, keep_sketches: bool = False) -> DataFrame:
    """Weekly traders rollup over ETH sales; the median is over the whole week."""
    return collection_traders(sales, "1 week", keep_sketches=keep_sketches)


_ETH = "payment_symbol = 'ETH'"

_COLLECTION_DAY_SQL = """
SELECT collection_id, {day} AS bucket,
       avg(total_price) AS mean_price,
       quantile_disc(total_price, 0.5) AS median_price,
       count(*) AS volume,
       sum(total_price) AS volume_eth,
       last(asset_id ORDER BY total_price, id, time) FILTER (WHERE total_price IS NOT NULL)
           AS most_expensive_nft_id,
       max(total_price) AS max_price
FROM nft_sales {where}
GROUP BY ALL
"""

COLLECTIONS_DAILY_SQL = _COLLECTION_DAY_SQL.format(day=sqltext.DAY, where=f"WHERE {_ETH}")

COLLECTIONS_DAILY_ALL_SYMBOLS_SQL = _COLLECTION_DAY_SQL.format(day=sqltext.DAY, where="")

ASSETS_DAILY_SQL = f"""
SELECT {sqltext.DAY} AS bucket, asset_id, collection_id,
       avg(total_price) AS mean_price,
       quantile_disc(total_price, 0.5) AS median_price,
       count(*) AS volume,
       sum(total_price) AS volume_eth,
       first(total_price ORDER BY time, id) AS open_price,
       max(total_price) AS high_price,
       min(total_price) AS low_price,
       last(total_price ORDER BY time, id) AS close_price
FROM nft_sales WHERE {_ETH}
GROUP BY ALL
HAVING count(*) > 1
"""

_TRADERS_SQL = """
SELECT {bucket} AS bucket, collection_id,
       count(*) AS volume,
       sum(total_price) AS volume_eth,
       max(total_price) AS max_price,
       quantile_disc(total_price, 0.5) AS median_price,
       count(DISTINCT seller_account) AS seller_count,
       count(DISTINCT winner_account) AS winner_count
FROM nft_sales WHERE payment_symbol = 'ETH'
GROUP BY ALL
"""

COLLECTION_TRADERS_DAILY_SQL = _TRADERS_SQL.format(bucket=sqltext.DAY)
COLLECTION_TRADERS_WEEKLY_SQL = _TRADERS_SQL.format(bucket=sqltext.WEEK)
