"""How long assets are held between sales.

Each sale of an asset after its first has a holding period: the time since
the asset's previous sale (every currency; sales at one instant are
ordered by id).  Periods are summarised per collection and calendar month
of the later sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.functions.ordered import lower_median
from mintscope.operators.sequence import with_previous


def holding_periods(sales: DataFrame) -> DataFrame:
    """Per resale: asset, collection, time and hours since the asset's previous sale."""
    rows = sales.filter(F.col("asset_id").isNotNull()).select("id", "time", "asset_id", "collection_id")
    paired = with_previous(rows, "asset_id", ["time", "id"], ["time"])
    return paired.filter(F.col("prev_time").isNotNull()).select(
        "id",
        "time",
        "asset_id",
        "collection_id",
        ((F.unix_micros("time") - F.unix_micros("prev_time")) / 3.6e9).alias("hold_hours"),
    )


def asset_holding_periods(sales: DataFrame) -> DataFrame:
    """Per collection and month: resales and their mean, median and longest holding time."""
    return (
        holding_periods(sales)
        .groupBy("collection_id", F.date_trunc("month", "time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("resales"),
            F.avg("hold_hours").alias("mean_hold_hours"),
            lower_median("hold_hours").alias("median_hold_hours"),
            F.max("hold_hours").alias("max_hold_hours"),
        )
    )


ASSET_HOLDING_PERIODS_SQL = """
WITH p AS (
  SELECT collection_id, time,
         lag(time) OVER (PARTITION BY asset_id ORDER BY time, id) AS prev_time
  FROM nft_sales WHERE asset_id IS NOT NULL),
h AS (
  SELECT collection_id, date_trunc('month', time::TIMESTAMP) AS month,
         (epoch_us(time) - epoch_us(prev_time)) / 3.6e9 AS hold_hours
  FROM p WHERE prev_time IS NOT NULL)
SELECT collection_id, month, count(*) AS resales, avg(hold_hours) AS mean_hold_hours,
       quantile_disc(hold_hours, 0.5) AS median_hold_hours, max(hold_hours) AS max_hold_hours
FROM h GROUP BY ALL
"""
