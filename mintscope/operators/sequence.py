"""The previous row of each key in a sort order, without one task per key.

``lag()`` over a window partitioned by key puts every row of a key in one
task, and one asset may hold a third of all sales.  Here rows are
range-partitioned on (key, order), so a hot key spans several partitions;
the previous row is taken inside each partition, and the first row of a
key in a partition takes the last row of the nearest earlier partition
when that row has the same key.  Only one row per partition is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__seq_part"


def with_previous(
    df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + v`` for each value: the value on the previous row of the same
    ``key`` under ``order`` (NULL on a key's first row).

    ``order`` must make rows of one key distinct for the result to be
    deterministic.  The sorted rows are checkpointed so that both passes see
    the same partitions.
    """
    sort: list[Column] = [F.col(key)] + [F.col(c) for c in order]
    rows = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy(_PART, key).orderBy(*[F.col(c) for c in order])
    local = rows.select(
        "*",
        *[F.lag(v).over(w).alias(prefix + v) for v in values],
        (F.row_number().over(w) == 1).alias("__first"),
    )
    tail = rows.groupBy(_PART).agg(
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(v) for v in values]), F.struct(*sort)).alias("t")
    )
    # One row per partition: the last row of the nearest earlier partition.
    before = tail.select(
        _PART, F.lag("t").over(Window.orderBy(_PART)).alias("b")
    )
    joined = local.join(F.broadcast(before), _PART, "left")
    carry = F.col("__first") & (F.col("b.k") == F.col(key))
    out = joined
    for v in values:
        out = out.withColumn(prefix + v, F.when(carry, F.col(f"b.{v}")).otherwise(F.col(prefix + v)))
    return out.drop(_PART, "__first", "b")


def with_runs(df: DataFrame, key: str, order: list[str], value: str, name: str = "run") -> DataFrame:
    """Add ``name``: the number, from 1, of the run of equal ``value`` that a row of ``key`` belongs to.

    Runs follow ``order``, which must make rows of one key distinct; two nulls are equal.
    A run may span partitions.
    """
    sort: list[Column] = [F.col(key)] + [F.col(c) for c in order]
    rows = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy(_PART, key).orderBy(*order)
    changed = (F.row_number().over(w) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(w))
    local = rows.withColumn("__new", changed.cast("long")).withColumn(name, F.sum("__new").over(w)).drop("__new")
    place = F.struct(*order)
    parts = rows.groupBy(_PART, F.col(key).alias("__key")).agg(
        F.min_by(F.struct(value), place).alias("head"), F.max_by(F.struct(value), place).alias("tail")
    )
    runs = local.groupBy(_PART, F.col(key).alias("__key")).agg(F.max(name).alias("runs"))
    # A key has at most one row per partition here.
    over_parts = Window.partitionBy("__key").orderBy(_PART)
    joined = F.coalesce(F.col("head").eqNullSafe(F.lag("tail").over(over_parts)) & F.lag("runs").over(over_parts).isNotNull(), F.lit(False))
    earlier = over_parts.rowsBetween(Window.unboundedPreceding, -1)
    before = (
        parts.join(runs, [_PART, "__key"])
        .withColumn("__joined", joined.cast("long"))
        .withColumn("__before", F.coalesce(F.sum(F.col("runs") - F.col("__joined")).over(earlier), F.lit(0)) - F.col("__joined"))
        .filter("__before != 0")
        .select(F.col(_PART).alias("__at"), "__key", "__before")
    )
    # Only a partition's first key can have begun before it, so this is one row per partition at most.
    return (
        local.join(F.broadcast(before), (F.col(_PART) == F.col("__at")) & (F.col(key) == F.col("__key")), "left")
        .withColumn(name, F.col(name) + F.coalesce("__before", F.lit(0)))
        .drop(_PART, "__at", "__key", "__before")
    )
