"""Reading a corpus, and the pieces of work its operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.session import configure


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of the corpus folder."""
    return configure(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text becomes an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, told by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def by_row(function: Callable[..., dict], schema: pa.Schema, *columns: str):
    """A function for ``mapInArrow`` that calls ``function(*columns)`` for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(name).to_pylist() for name in columns]
            rows = [function(*row) for row in zip(*values, strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int
) -> list[tuple[str, int]]:
    """``(text, label)`` of at most ``per_class`` documents of either class, for fitting a model.

    Documents kept from training, and labels that are null or contradict each other, are left out.
    The choice follows a hash of the id, so it is the same at every run and spread over the corpus.
    """
    known = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .filter("label = other")
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.filter(F.col("label") == side).orderBy(*order).limit(per_class) for side in (0, 1)]
    # At most 2 * per_class ids: small enough for every executor.
    few = F.broadcast(chosen[0].unionByName(chosen[1]).select("doc_id", "label"))
    rows = id_and_text(docs).join(few, "doc_id").orderBy(*order, "text").select("text", "label")
    return [(row.text, int(row.label)) for row in rows.collect()]


def scores(docs: DataFrame, score: Callable[[list[str]], list[float]]) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``; ``score`` takes some hundred texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                found = pa.array(score(part.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], names=["doc_id", "score"])

    rows = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double")
