"""Global row numbers without moving all rows into one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Here rows are range-partitioned on the order, numbered within their
partition, and each partition's offset comes from a table with one row per
partition, which is the only thing gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__rank_part"
_LOCAL = "__rank_local"


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbers to be deterministic; ``kind`` is their type.  The sorted rows are checkpointed to the
    shared checkpoint folder so that both passes see the same partitions.
    """
    sorted_rows = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    numbered = sorted_rows.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    )
    sizes = sorted_rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        (
            F.sum("__n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("__offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.coalesce("__offset", F.lit(0)) + F.col(_LOCAL)).cast(kind))
        .drop(_PART, _LOCAL, "__offset")
    )
