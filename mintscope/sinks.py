"""Writers for warehouse tables, rollups and dashboard datasets.

Partitioned outputs are rebalanced on their partition column before
writing: adaptive execution splits a hot day over several tasks and files
and merges small days, without a sampling pass over the input.  Rows inside
each file are sorted on the lookup columns for min/max pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintscope.functions.timebucket import utc_date
from mintscope.sources.warehouse import SALE_DATE

# Partition column of stored rollups and datasets.
BUCKET_DATE = "bucket_date"


def _by_day(df: DataFrame, day: str, cluster: list[str]) -> DataFrame:
    return df.hint("rebalance", day).sortWithinPartitions(day, *cluster)


def write_sales(sales: DataFrame, path: str, mode: str = "append") -> None:
    """Store sales partitioned by UTC day, clustered on collection and asset."""
    out = sales.withColumn(SALE_DATE, utc_date("time"))
    (
        _by_day(out, SALE_DATE, ["collection_id", "asset_id", "time"])
        .write.mode(mode)
        .partitionBy(SALE_DATE)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store a dimension table as plain Parquet."""
    df.write.mode(mode).parquet(path)


def write_rollup(
    rollup: DataFrame, path: str, mode: str = "overwrite", bucket: str = "bucket"
) -> None:
    """Store a rollup or dataset partitioned by the day of its bucket.

    With ``mode='overwrite'`` and ``dynamic=True`` semantics (see
    :func:`replace_buckets`) only the written days are replaced.
    """
    out = rollup.withColumn(BUCKET_DATE, utc_date(bucket))
    (
        _by_day(out, BUCKET_DATE, [bucket])
        .write.mode(mode)
        .partitionBy(BUCKET_DATE)
        .parquet(path)
    )


def replace_buckets(rollup: DataFrame, path: str, bucket: str = "bucket", emptied: DataFrame | None = None) -> None:
    """Overwrite only the bucket days present in ``rollup``; others stay.

    The days in ``emptied``, a frame of one date column, keep a single row of nulls,
    which :func:`read_stored` leaves out.
    """
    out = rollup.withColumn(BUCKET_DATE, utc_date(bucket))
    if emptied is not None:
        out = out.unionByName(emptied.toDF(BUCKET_DATE), allowMissingColumns=True)
    (
        _by_day(out, BUCKET_DATE, [bucket])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_DATE)
        .parquet(path)
    )


def read_stored(
    spark, path: str, columns: list[str], schema: T.StructType | None = None, bucket: str = "bucket"
) -> DataFrame:
    """A stored rollup or dataset with its declared column order.

    With ``schema`` (the rollup's columns) an empty stored rollup, which has
    no data files to infer a schema from, reads as an empty table.
    """
    reader = spark.read
    if schema is not None:
        fields = [f for f in schema.fields if f.name != BUCKET_DATE]
        reader = reader.schema(T.StructType(fields + [T.StructField(BUCKET_DATE, T.DateType())]))
    return reader.parquet(path).filter(F.col(bucket).isNotNull()).select(*columns)
