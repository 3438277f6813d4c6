"""Places of rows in a sort order, without bringing a whole table or group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintscope.session import shared_dir


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, a row's number from 0 under ``order`` (nulls first).

    Rows are range-partitioned and numbered within their partition; only the sizes of the
    partitions are added up in one place.  Rows equal in ``order`` are numbered in any order.
    """
    return _numbered(rows, *order).drop("__part")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """:func:`numbered` with ``__part``, the partition in which a row was numbered."""
    shared_dir(rows.sparkSession)
    local = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("place", 33))
        .checkpoint()
    )
    sizes = local.groupBy("__part").agg(F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", F.coalesce(earlier, F.lit(0)).alias("__offset"))
    # One row per partition.
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn("place", F.col("__offset") + F.col("place").bitwiseAND((1 << 33) - 1))
        .drop("__offset")
    )


def numbered_within(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, a row's number from 0 within its ``group``, ``size``, that of the group, and
    ``before``, the number of rows in all groups before it.

    A null group is a group like any other, and one group may span many partitions.
    """
    all_rows = _numbered(rows, group, *order)
    # A group's rows are joined with its first place partition by partition, so that a large one is split.
    runs = all_rows.groupBy("__part", F.col(group).alias("__group")).agg(F.min("place").alias("before"), F.count("*").alias("size"))
    groups = runs.groupBy(F.col("__group").alias("__same")).agg(F.min("before").alias("before"), F.sum("size").alias("size"))
    known = runs.select(F.col("__part").alias("__run"), "__group").join(groups, F.col("__group").eqNullSafe(F.col("__same")))
    return (
        all_rows.join(known, (F.col("__part") == F.col("__run")) & F.col(group).eqNullSafe(F.col("__group")))
        .withColumn("place", F.col("place") - F.col("before"))
        .drop("__part", "__run", "__group", "__same")
    )
