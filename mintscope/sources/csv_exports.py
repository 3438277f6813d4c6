"""Bulk exports of the warehouse as CSV files.

Each export has a header, quoted fields and embedded JSON, and lists the
declared columns in order; columns are taken by position.  An unquoted
empty field is NULL while a quoted empty string stays an empty string.
Multi-line records make these files unsplittable, so convert them to
Parquet once and query the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintscope import schemas

EXPORT_FILES = {
    "nft_accounts": "001_accounts.csv",
    "nft_collections": "002_collections.csv",
    "nft_assets": "003_assets.csv",
    "nft_sales": "004_nft_sales.csv",
}

# Stand-in for a quoted empty string while the parser runs; it cannot occur
# in text the exports were written from.
_EMPTY = "\u0000"


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One export file, its columns taken by position with the declared types."""
    schema = schemas.TABLE_SCHEMAS[table]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        text = F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name))
        cols.append((text if isinstance(f.dataType, T.StringType) else text.cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def load_csv_tables(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """The four exports under ``directory`` by table name."""
    directory = directory.rstrip("/")
    return {t: read_export(spark, f"{directory}/{f}", t) for t, f in EXPORT_FILES.items()}


def write_export(df: DataFrame, path: str) -> None:
    """Write a table as an export folder of CSV parts in the same dialect."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
