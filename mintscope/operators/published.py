"""Stored rollups and dashboard datasets under fixed names, replaced in one step.

A dataset lives in ``<root>/<name>``, partitioned by the run that wrote a row and by the
day of its bucket.  A run writes new files only; then one row per dataset and rewritten
day goes to ``<root>/commits`` as a single file, which appears as a whole.  Readers take each
day from the last committed run that rewrote it, so they see all datasets as they were before
a run or as they are after it, also when the run broke off.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintscope import schemas, sinks
from mintscope.plans import datasets, rollups
from mintscope.session import path_kind
from mintscope.sources.warehouse import Warehouse

_TRADERS = rollups.TRADERS_COLUMNS + rollups.TRADERS_SKETCH_COLUMNS

#: Columns of each dataset.
DATASETS = {
    "collections_daily": rollups.COLLECTIONS_DAILY_COLUMNS,
    "collections_daily_all_symbols": rollups.COLLECTIONS_DAILY_COLUMNS,
    "assets_daily": rollups.ASSETS_DAILY_COLUMNS,
    "collection_traders_daily": _TRADERS,
    "collection_traders_weekly": _TRADERS,
    "collections_daily_view": datasets.COLLECTIONS_VIEW_COLUMNS,
    "assets_daily_view": datasets.ASSETS_VIEW_COLUMNS,
}

COMMITS = "commits"
#: A null day stands for all days; a batch is one of the ingests whose sales the run took into account.
COMMITS_SCHEMA = "run string, dataset string, day date, batch string"


def dataset_rows(name: str, db: Warehouse, stored: dict[str, DataFrame]) -> DataFrame:
    """The rows of one dataset from the tables of ``db``; dashboard datasets build on ``stored`` rollups."""
    if name == "collections_daily_view":
        rows = datasets.collections_daily_view(db, stored["collections_daily_all_symbols"])
    elif name == "assets_daily_view":
        rows = datasets.assets_daily_view(db, stored["assets_daily"])
    elif name.startswith("collection_traders"):
        rows = getattr(rollups, name)(db.sales, keep_sketches=True)
    else:
        rows = getattr(rollups, name)(db.sales)
    return rows.select(*DATASETS[name])


def dataset_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """The column types of every dataset; runs nothing."""
    empty = Warehouse(loader=lambda name: spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]))
    found: dict[str, DataFrame] = {}
    for name in DATASETS:
        found[name] = dataset_rows(name, empty, found)
    return {name: rows.schema for name, rows in found.items()}


@dataclass(frozen=True)
class PublishedDatasets:
    """The datasets stored under ``root``.  Any number may read them while one job writes."""

    spark: SparkSession
    root: str

    @cached_property
    def schemas(self) -> dict[str, T.StructType]:
        return dataset_schemas(self.spark)

    def commits(self) -> DataFrame:
        path = f"{self.root}/{COMMITS}"
        if path_kind(self.spark, path) is None:
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(path)

    def new_run(self) -> str:
        """A name for the next run, which sorts after those of all committed ones."""
        last = self.commits().agg(F.max("run")).first()[0]
        number = int(last.split("-")[0]) + 1 if last else 0
        return f"{number:08d}-{uuid.uuid4().hex[:8]}"

    def write(self, run: str, name: str, rows: DataFrame) -> None:
        """Store ``rows`` without showing them to readers yet."""
        sinks.write_rollup(rows, f"{self.root}/{name}/run={run}", mode="errorifexists")

    def written(self, run: str, name: str) -> DataFrame:
        """What ``run`` stored of a dataset, committed or not."""
        return sinks.read_stored(self.spark, f"{self.root}/{name}/run={run}", DATASETS[name], self.schemas[name])

    def commit(self, run: str, touched: DataFrame | None = None, batches: DataFrame | None = None) -> None:
        """Show readers what ``run`` wrote.

        It replaces the days in ``touched (dataset, day)``, or all of every dataset.
        """
        if touched is None:
            touched = self.spark.createDataFrame([(name, None) for name in DATASETS], "dataset string, day date")
        rows = touched.select("dataset", "day")
        if batches is not None:
            rows = rows.unionByName(batches.select("batch"), allowMissingColumns=True)
        else:
            rows = rows.withColumn("batch", F.lit(None).cast("string"))
        # A single file appears at once or not at all.
        rows.select(F.lit(run).alias("run"), "dataset", "day", "batch").coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one dataset by ``rows``; what was stored."""
        run = self.new_run()
        self.write(run, name, rows)
        self.commit(run, self.spark.createDataFrame([(name, None)], "dataset string, day date"))
        return self.written(run, name)

    def read(self, name: str) -> DataFrame:
        """A dataset as the last committed runs left it."""
        commits = self.commits().filter(F.col("dataset") == name)
        whole = commits.filter(F.col("day").isNull()).agg(F.max("run")).first()[0]
        if whole is None:
            raise LookupError(f"{name} has not been published under {self.root}")
        # One row per calendar day that was rewritten since.
        later = F.broadcast(
            commits.filter((F.col("run") > whole) & F.col("day").isNotNull())
            .groupBy(F.col("day").alias(sinks.BUCKET_DATE))
            .agg(F.max("run").alias("last"))
        )
        return (
            self._stored(name)
            .filter(F.col("run") >= whole)
            .join(later, sinks.BUCKET_DATE, "left")
            .filter(F.col("run") == F.coalesce("last", F.lit(whole)))
            .select(*DATASETS[name])
        )

    def _stored(self, name: str) -> DataFrame:
        fields = [*self.schemas[name].fields, T.StructField("run", T.StringType()), T.StructField(sinks.BUCKET_DATE, T.DateType())]
        return self.spark.read.schema(T.StructType(fields)).parquet(f"{self.root}/{name}")
