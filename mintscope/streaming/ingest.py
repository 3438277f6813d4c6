"""Continuous ingest of landed feed pages.

Pages arrive as files in page order.  Each micro-batch is validated and
loaded exactly like a batch ingest (pages apply in ascending page id).  The
stream has no watermark, so no old event is dropped, and its progress is
checkpointed: a stopped job restarts at the first page it has not
committed.  A micro-batch replayed after a failure loads nothing twice,
because every load is insert-if-absent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mintscope import schemas
from mintscope.operators.ingest import WarehouseStore, ingest_pages


def start_ingest_stream(
    spark: SparkSession,
    pages_source: str,
    warehouse: WarehouseStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_filter: str | None = None,
) -> StreamingQuery:
    """Start loading page files under ``pages_source`` into ``warehouse``."""
    reader = spark.readStream.schema(schemas.EVENT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    pages = reader.parquet(pages_source)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_pages(replace(warehouse, spark=batch.sparkSession), batch)

    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
