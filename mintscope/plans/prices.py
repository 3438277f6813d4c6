"""Price percentiles from stored summaries, and sales far off the usual price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope.functions.timebucket import day_bucket
from mintscope.operators.medians import exact_medians
from mintscope.plans.common import priced_in_eth
from mintscope.sources.warehouse import Warehouse

#: Size of a price summary: exact up to as many prices, beyond that within about 0.2% of their ranks.
SUMMARY_SIZE = 2_000
COLLECTION_PRICES_COLUMNS = ["bucket", "collection_id", "price_summary"]
BANDS = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def collection_prices_daily(sales: DataFrame) -> DataFrame:
    """Per collection and UTC day, a summary of its ETH prices (a KLL sketch).

    Summaries add up: those of any days merge into one of all their prices.
    """
    return (
        priced_in_eth(sales)
        .groupBy(day_bucket("time").alias("bucket"), "collection_id")
        .agg(F.kll_sketch_agg_double("total_price", F.lit(SUMMARY_SIZE)).alias("price_summary"))
    )


def price_bands(daily: DataFrame, *by: Column | str) -> DataFrame:
    """Number of prices and their percentiles for each group of daily summaries.

    ``daily`` are rows of :func:`collection_prices_daily` for any range of days.
    """
    keys = [F.col(key) if isinstance(key, str) else key for key in by]
    merged = daily.groupBy(*keys).agg(F.kll_merge_agg_double("price_summary", F.lit(SUMMARY_SIZE)).alias("__all"))
    return merged.select(
        "*",
        F.kll_sketch_get_n_double("__all").alias("prices"),
        *(F.kll_sketch_get_quantile_double("__all", F.lit(share)).alias(name) for name, share in BANDS.items()),
    ).drop("__all")


def collection_price_bands(daily: DataFrame) -> DataFrame:
    """Price percentiles per calendar month and collection."""
    return price_bands(daily, F.date_trunc("month", "bucket").alias("month"), "collection_id")


def price_outliers(db: Warehouse, factor: float = 10.0, least: int = 10) -> DataFrame:
    """ETH sales priced at ``factor`` times their collection's usual price or more, or at that part of it or less.

    The usual price is the median of the collection's sales on the seven days before the sale's own day.
    Sales with fewer than ``least`` such sales before them, or a median of 0 or less, are not judged.
    """
    sales = priced_in_eth(db.sales).filter("collection_id is not null").withColumn("day", day_bucket("time"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda k: F.timestamp_micros(F.unix_micros("day") + k * F.lit(86_400_000_000))))
    before = (
        sales.groupBy("collection_id", "day", "total_price")
        .agg(F.count("*").alias("n"))
        .withColumn("day", later)
        .groupBy("collection_id", "day", F.col("total_price").alias("typical_price"))
        .agg(F.sum("n").alias("prior_sales"))
    )
    usual = exact_medians(before, ["collection_id", "day"], "typical_price", "prior_sales")
    ratio = F.col("total_price") / F.col("typical_price")
    return (
        sales.join(usual.filter((F.col("prior_sales") >= least) & (F.col("typical_price") > 0)), ["collection_id", "day"])
        .withColumn("ratio", ratio)
        .filter((F.col("ratio") >= factor) | (F.col("ratio") <= 1 / factor))
        .select("id", "time", "collection_id", "asset_id", "total_price", "prior_sales", "typical_price", "ratio")
    )
