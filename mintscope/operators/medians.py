"""Exact medians of groups of any size.

A group's values are spread over several tasks in ascending order.  The sums per task tell in which
of them the median lies, so only that part of the group is counted through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"


def exact_medians(counted: DataFrame, keys: list[str], value: str, count: str = "n") -> DataFrame:
    """Per group: ``keys``, ``count`` (its size n) and the ``value`` at rank ceil(n/2), ascending.

    ``counted`` has one row per group and different value, with how often the group has it in
    ``count``.  Groups with a null key are left out.
    """
    parts = counted.dropna(subset=keys).repartitionByRange(*keys, value).withColumn(_PART, F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    place = (
        parts.groupBy(*keys, _PART)
        .agg(F.sum(count).alias("__here"))
        .withColumn("__upto", F.sum("__here").over(group.orderBy(_PART)))
        .withColumn("__size", F.sum("__here").over(group))
        .withColumn("__rank", F.expr("(__size + 1) div 2"))
        .filter("__rank > __upto - __here and __rank <= __upto")
    )
    running = F.sum(count).over(Window.partitionBy(*keys, _PART).orderBy(value))
    return (
        parts.withColumn("__seen", running)
        .join(place, [*keys, _PART])
        .filter("__upto - __here + __seen >= __rank")
        .groupBy(*keys)
        .agg(F.first("__size").alias(count), F.min(value).alias(value))
    )
