"""Every account's buying sprees, kept up to date while sales arrive in any order.

Purchases of one account in the same half hour always belong together, so they are first summed
up per account, half hour and asset.  An account has at most 48 half hours a day, however much it
buys, and sessions are found among these.  There is no watermark: a sale of any age counts, and a
late one may join two sessions into one.

The sums of micro-batch n are stored under ``cells/batch=n``, and the sessions of all accounts that
bought something in it under ``sessions/batch=n``.  A batch that is repeated after a stop has the
same number and rows and replaces what it wrote before, so nothing is lost or counted twice.
A last one-row file under ``finished/batch=n`` says that the batch is complete.  Readers take each
account's sessions from the last complete batch that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintscope import schemas
from mintscope.functions.timebucket import time_bucket
from mintscope.session import path_kind

#: A longer pause between two purchases begins a new session.
PAUSE = "INTERVAL 30 MINUTES"

CELLS = "account_id bigint, slot timestamp, asset_id bigint, collection_id bigint, started timestamp, ended timestamp, purchases bigint, spent_eth double"
SESSIONS = "account_id bigint, started timestamp, ended timestamp, purchases bigint, assets bigint, collections bigint, spent_eth double"


def purchase_cells(sales: DataFrame) -> DataFrame:
    """Purchases summed up per account, half hour, asset and collection; sales without a winner are none."""
    return (
        sales.filter(F.col("winner_account").isNotNull())
        .groupBy(F.col("winner_account").alias("account_id"), time_bucket("30 minutes", "time").alias("slot"), "asset_id", "collection_id")
        .agg(
            F.min("time").alias("started"),
            F.max("time").alias("ended"),
            F.count("*").alias("purchases"),
            F.sum(F.when(F.col("payment_symbol") == "ETH", F.col("total_price"))).alias("spent_eth"),
        )
    )


def buying_sessions(cells: DataFrame) -> DataFrame:
    """One row per account and session, from :func:`purchase_cells` of any number of batches."""
    by_time = Window.partitionBy("account_id").orderBy("slot")
    before = F.lag("ended").over(by_time)
    begins = before.isNull() | (F.col("started") > before + F.expr(PAUSE))
    slots = (
        cells.groupBy("account_id", "slot")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
        .withColumn("begun", F.when(begins, F.col("started")))
        .select("account_id", "slot", F.last("begun", ignorenulls=True).over(by_time).alias("session"))
    )
    return (
        cells.join(slots, ["account_id", "slot"])
        .groupBy("account_id", F.col("session").alias("started"))
        .agg(
            F.max("ended").alias("ended"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("asset_id").alias("assets"),
            F.count_distinct("collection_id").alias("collections"),
            F.sum("spent_eth").alias("spent_eth"),
        )
    )


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def add_purchases(sales: DataFrame, path: str, batch_id: int) -> None:
    """Take micro-batch ``batch_id`` into the sessions stored at ``path``; doing so twice changes nothing."""
    spark = sales.sparkSession
    purchase_cells(sales).write.mode("overwrite").parquet(f"{path}/cells/batch={batch_id}")
    # Batches run one after another, so a later number can't be there yet.
    cells = _batches(spark, f"{path}/cells", CELLS)
    buyers = cells.filter(F.col("batch") == batch_id).select("account_id").distinct()
    touched = cells.join(buyers, "account_id", "left_semi")
    buying_sessions(touched).write.mode("overwrite").parquet(f"{path}/sessions/batch={batch_id}")
    now = spark.range(1).select(F.current_timestamp().alias("finished")).coalesce(1)
    now.write.mode("overwrite").parquet(f"{path}/finished/batch={batch_id}")


def start_sessions_stream(
    spark: SparkSession,
    sales_source: str,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_filter: str | None = None,
) -> StreamingQuery:
    """Start keeping the sessions at ``path`` up to date with the sales files in ``sales_source``."""
    reader = spark.readStream.schema(schemas.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    writer = (
        reader.parquet(sales_source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_purchases(batch, path, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All sessions as of the last finished micro-batch."""
    # One row per micro-batch.
    finished = F.broadcast(_batches(spark, f"{path}/finished", "finished timestamp").filter("finished is not null").select("batch"))
    stored = _batches(spark, f"{path}/sessions", SESSIONS).join(finished, "batch", "left_semi")
    newest = stored.groupBy("account_id").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["account_id", "batch"]).drop("batch")
