"""Filters shared by the query plans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope.functions.timebucket import interval_before, to_utc_timestamp_literal, utc_date
from mintscope.sources.warehouse import SALE_DATE

# Default as-of time of relative queries: the data covers 2021.
DEFAULT_AS_OF = datetime(2022, 1, 1, tzinfo=timezone.utc)


def lookback_start(as_of, lookback: str) -> Column:
    """``as_of`` minus ``lookback`` as a constant timestamp column."""
    return interval_before(to_utc_timestamp_literal(as_of), lookback)


def time_after(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Sales strictly after ``cutoff``, with a day predicate for pruning."""
    out = sales.filter(F.col("time") > cutoff)
    if SALE_DATE in sales.columns:
        out = out.filter(F.col(SALE_DATE) >= utc_date(cutoff))
    return out


def time_between(sales: DataFrame, start: Column, end: Column) -> DataFrame:
    """Sales with ``start <= time <= end``, with a day predicate for pruning."""
    out = sales.filter(F.col("time").between(start, end))
    if SALE_DATE in sales.columns:
        out = out.filter(F.col(SALE_DATE).between(utc_date(start), utc_date(end)))
    return out


def time_before(sales: DataFrame, end: Column, inclusive: bool = False) -> DataFrame:
    """Sales before ``end`` (or at it when ``inclusive``)."""
    cond = F.col("time") <= end if inclusive else F.col("time") < end
    out = sales.filter(cond)
    if SALE_DATE in sales.columns:
        out = out.filter(F.col(SALE_DATE) <= utc_date(end))
    return out


def time_within(sales: DataFrame, start: Column | None, end: Column | None) -> DataFrame:
    """Sales with ``start <= time < end``, with a day predicate for pruning; None leaves a side open."""
    by_day = SALE_DATE in sales.columns
    if start is not None:
        sales = sales.filter(F.col("time") >= start)
        sales = sales.filter(F.col(SALE_DATE) >= utc_date(start)) if by_day else sales
    return sales if end is None else time_before(sales, end)


def recent(sales: DataFrame, as_of, lookback: str) -> DataFrame:
    """Sales with ``time > as_of - lookback``; no upper bound."""
    return time_after(sales, lookback_start(as_of, lookback))


def paid_in(sales: DataFrame, symbol: str | None) -> DataFrame:
    """Sales whose payment symbol equals ``symbol`` exactly; all when None."""
    if symbol is None:
        return sales
    return sales.filter(F.col("payment_symbol") == F.lit(symbol))


def price_rank_desc() -> list[Column]:
    """Highest price first, NULL last, then lower sale id, then earlier time."""
    return [F.col("total_price").desc_nulls_last(), F.col("id").asc(), F.col("time").asc()]


def priced_in_eth(sales: DataFrame) -> DataFrame:
    """ETH sales with a price that is neither null nor NaN nor infinite."""
    return paid_in(sales, "ETH").filter(F.abs("total_price") < F.lit(float("inf")))
