"""Refreshing stored rollups after new or late sales arrive.

A bucket is always recomputed from its sales, never patched, because
medians and the more-than-one-sale rule do not add up.  Only the buckets
inside the refresh window are rewritten (dynamic partition overwrite by
bucket day); a refreshed bucket day that no longer has rows is cleared
explicitly, since an overwrite leaves alone days it writes nothing to.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope import sinks
from mintscope.functions.timebucket import day_bucket, interval_before, to_utc_timestamp_literal, utc_date
from mintscope.plans.common import time_within
from mintscope.sources.warehouse import SALE_DATE


def floor_day(ts: Column) -> Column:
    return day_bucket(ts)


def refresh_window(as_of, start_offset: str | None, end_offset: str) -> tuple[Column | None, Column]:
    """``[floor_day(as_of - start_offset), floor_day(as_of - end_offset))``."""
    now = to_utc_timestamp_literal(as_of)
    hi = floor_day(interval_before(now, end_offset))
    lo = None if start_offset is None else floor_day(interval_before(now, start_offset))
    return lo, hi


def _in_window(bucket: Column, lo: Column | None, hi: Column) -> Column:
    cond = bucket < hi
    return cond if lo is None else cond & (bucket >= lo)


def realtime_rollup(
    stored: DataFrame, sales: DataFrame, build: Callable[[DataFrame], DataFrame], cutoff
) -> DataFrame:
    """Stored buckets before ``cutoff`` plus a live aggregate of sales from it on."""
    cut = to_utc_timestamp_literal(cutoff)
    live = build(time_within(sales, cut, None))
    return stored.filter(F.col("bucket") < cut).unionByName(live.select(*stored.columns))


def refresh_stored_rollup(
    spark,
    path: str,
    sales: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    columns: list[str],
    lo: Column | None,
    hi: Column,
    changed_days: DataFrame | None = None,
) -> None:
    """Rewrite the stored rollup at ``path`` for the buckets in ``[lo, hi)``.

    With ``changed_days`` (column ``bucket``) only those days are recomputed.  Other
    days' files are left alone; a day that has no rows any more is cleared.
    """
    schema = build(sales.limit(0)).select(*columns).schema
    window_sales = time_within(sales, lo, hi)
    stored_days = (
        sinks.read_stored(spark, path, columns, schema)
        .filter(_in_window(F.col("bucket"), lo, hi))
        .select(utc_date("bucket").alias(SALE_DATE))
        .distinct()
    )
    if changed_days is not None:
        # One row per calendar day.  Joined on the partition column, it prunes the scan.
        days = F.broadcast(changed_days.select(utc_date("bucket").alias(SALE_DATE)).distinct())
        if SALE_DATE not in sales.columns:
            window_sales = window_sales.withColumn(SALE_DATE, utc_date("time"))
        window_sales = window_sales.join(days, SALE_DATE, "left_semi")
        stored_days = stored_days.join(days, SALE_DATE, "left_semi")
    fresh = build(window_sales).filter(_in_window(F.col("bucket"), lo, hi)).select(*columns).checkpoint()
    emptied = stored_days.join(fresh.select(utc_date("bucket").alias(SALE_DATE)), SALE_DATE, "left_anti")
    sinks.replace_buckets(fresh, path, emptied=emptied.checkpoint())
