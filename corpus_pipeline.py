"""From raw documents to packed training sequences.

Toxic documents go, then all but one of each group of near-duplicates, then documents
that hold benchmark items; secrets in the remaining texts are masked, and the texts are
packed into sequences.  Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintscope.llm.corpus import read_corpus
from mintscope.llm.decontamination import drop_leaks
from mintscope.llm.packing import packed_pieces
from mintscope.llm.secrets import redact_secrets
from mintscope.llm.simhash import keep_one_of_each
from mintscope.llm.toxicity import fit_toxicity, keep_clean
from mintscope.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic."""
    return keep_clean(docs, fit_toxicity(docs, read_corpus(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return drop_leaks(docs, read_corpus(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the last one's result."""
    docs, folder = read_corpus(spark, tables_dir), new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
