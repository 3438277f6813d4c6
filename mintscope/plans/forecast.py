"""Seven-day forecast of each collection's daily ETH sale count.

The forecast blends the last week's level with the weekday profile of the
last four weeks, both read from the daily collection rollup.  Days without
sales count as zero.  Each collection's history is a few dozen rollup rows,
so the work is a grouped aggregate and a join on (collection, weekday);
the seven forecast days are generated per collection, not by a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.plans.rollups import collections_daily

HISTORY_DAYS = 28
HORIZON_DAYS = 7
# Weight of the weekday profile against the recent level.
PROFILE_WEIGHT = 0.5


def forecast_daily_counts(daily: DataFrame, start=None) -> DataFrame:
    """Forecast ``volume`` for the ``HORIZON_DAYS`` days from ``start``.

    ``daily`` has ``collection_id, bucket, volume``.  ``start`` defaults to
    the day after the newest bucket; history is the ``HISTORY_DAYS`` before.
    """
    if start is None:
        start_col = daily.agg(F.max("bucket")).scalar() + F.expr("INTERVAL 1 DAY")
    else:
        start_col = F.lit(start).cast("timestamp")
    begin = start_col - F.expr(f"INTERVAL {HISTORY_DAYS} DAYS")
    week_ago = start_col - F.expr("INTERVAL 7 DAYS")
    weeks = HISTORY_DAYS / 7
    history = daily.filter((F.col("bucket") >= begin) & (F.col("bucket") < start_col))
    level = history.groupBy("collection_id").agg(
        (F.sum(F.when(F.col("bucket") >= week_ago, F.col("volume")).otherwise(0)) / 7.0).alias("level"),
        (F.sum("volume") / float(HISTORY_DAYS)).alias("mean"),
    )
    profile = history.groupBy("collection_id", F.dayofweek("bucket").alias("dow")).agg(
        (F.sum("volume") / weeks).alias("dow_mean")
    )
    collections = daily.select("collection_id").distinct()
    days = collections.select(
        "collection_id",
        F.explode(
            F.sequence(start_col, start_col + F.expr(f"INTERVAL {HORIZON_DAYS - 1} DAYS"), F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    out = (
        days.join(level, "collection_id", "left")
        .join(profile, ["collection_id", "dow"], "left")
        .fillna(0.0, subset=["level", "mean", "dow_mean"])
    )
    seasonal_level = F.col("level") * (F.col("dow_mean") + 1.0) / (F.col("mean") + 1.0)
    forecast = (1 - PROFILE_WEIGHT) * seasonal_level + PROFILE_WEIGHT * F.col("dow_mean")
    return out.select("collection_id", "day", forecast.alias("forecast_volume"))


def collection_volume_forecast(sales: DataFrame, start=None) -> DataFrame:
    """Per collection, forecast ETH sale counts for the next seven days."""
    return forecast_daily_counts(collections_daily(sales).select("collection_id", "bucket", "volume"), start)
