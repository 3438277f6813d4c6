"""Rollups maintained continuously from a stream of sales.

The stream keeps one aggregation state per rollup group, with no watermark,
so a row of any age updates its group; the state lives in the checkpoint,
so a restart resumes without losing or counting a row twice.  Each
micro-batch emits the groups it changed (update mode) with their complete
values, and ``foreachBatch`` writes them into the stored rollup: the
changed bucket days are rewritten with the new rows in place of the old
ones.  Rewriting a day with complete values is idempotent, so a replayed
micro-batch leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from mintscope import schemas, sinks
from mintscope.functions.timebucket import time_bucket, utc_date
from mintscope.plans import rollups
from mintscope.plans.common import paid_in

# Large, long-lived state belongs in RocksDB rather than on the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamedRollup:
    """How one rollup is aggregated from a sales stream and published."""

    name: str
    keys: Callable[[], list]
    aggregates: Callable[[], list]
    publish: Callable[[DataFrame], DataFrame]
    stored_columns: list[str]
    key_columns: list[str]
    columns: list[str]


def _day(c: str = "time"):
    return time_bucket("1 day", c).alias("bucket")


COLLECTIONS_DAILY = StreamedRollup(
    name="collections_daily",
    keys=lambda: [F.col("collection_id"), _day()],
    aggregates=rollups.collection_day_aggregates,
    publish=lambda df: df,
    stored_columns=rollups.COLLECTIONS_DAILY_COLUMNS,
    key_columns=["collection_id", "bucket"],
    columns=rollups.COLLECTIONS_DAILY_COLUMNS,
)

ASSETS_DAILY = StreamedRollup(
    name="assets_daily",
    keys=lambda: [_day(), F.col("asset_id"), F.col("collection_id")],
    aggregates=rollups.asset_candle_aggregates,
    # Groups with a single sale stay in the state until a second one arrives.
    publish=lambda df: df.filter(F.col("volume") > 1),
    stored_columns=rollups.ASSETS_DAILY_COLUMNS,
    key_columns=["bucket", "asset_id", "collection_id"],
    columns=rollups.ASSETS_DAILY_COLUMNS,
)

COLLECTION_TRADERS_DAILY = StreamedRollup(
    name="collection_traders_daily",
    keys=lambda: [_day(), F.col("collection_id")],
    aggregates=rollups.traders_aggregates,
    publish=rollups.with_trader_counts,
    stored_columns=rollups.TRADERS_COLUMNS + rollups.TRADERS_SKETCH_COLUMNS,
    key_columns=["bucket", "collection_id"],
    columns=rollups.TRADERS_COLUMNS,
)


def merge_changed_groups(spark: SparkSession, changed: DataFrame, path: str, spec: StreamedRollup) -> None:
    """Put ``changed`` rows in place of their stored versions at ``path``."""
    changed = changed.select(*spec.stored_columns).checkpoint(eager=True)
    if changed.isEmpty():
        return
    days = changed.select(utc_date("bucket").alias(sinks.BUCKET_DATE)).distinct()
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        sinks.write_rollup(changed, path)
        return
    old = stored.join(F.broadcast(days), sinks.BUCKET_DATE, "left_semi").select(*spec.stored_columns)
    # Sales without a collection or asset form groups too, so null keys must match.
    same_group = reduce(and_, (old[key].eqNullSafe(changed[key]) for key in spec.key_columns))
    kept = old.join(changed, same_group, "left_anti")
    merged = kept.unionByName(changed).checkpoint(eager=True)
    sinks.replace_buckets(merged, path)


def start_rollup_stream(
    spark: SparkSession,
    sales_source: str,
    rollup_path: str,
    checkpoint: str,
    spec: StreamedRollup,
    symbol: str | None = "ETH",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_filter: str | None = None,
) -> StreamingQuery:
    """Start maintaining ``spec``'s rollup at ``rollup_path`` from sales files."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schemas.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    sales = reader.parquet(sales_source)
    grouped = paid_in(sales, symbol).groupBy(*spec.keys()).agg(*spec.aggregates())
    changed = spec.publish(grouped)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_changed_groups(batch.sparkSession, batch, rollup_path, spec)

    writer = (
        changed.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rollup(spark: SparkSession, path: str, spec: StreamedRollup) -> DataFrame:
    """The stored rollup with its published columns."""
    return sinks.read_stored(spark, path, spec.columns, rollup_schema(spark, spec))


def rollup_schema(spark: SparkSession, spec: StreamedRollup):
    """Schema of the stored rollup, from its aggregation over no rows."""
    empty = spark.createDataFrame([], schemas.SALES)
    return spec.publish(empty.groupBy(*spec.keys()).agg(*spec.aggregates())).select(*spec.stored_columns).schema
