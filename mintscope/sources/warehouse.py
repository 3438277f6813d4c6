"""The four warehouse tables, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mintscope import schemas
from mintscope.session import configure

# Partition column of a sales table written by ``sinks.write_sales``.
SALE_DATE = "sale_date"


class Warehouse:
    """The sales fact table and its three dimensions.

    Tables given to the constructor are used as they are; the others come
    from ``loader`` (a function of the table name) on first use, so a query
    only reads the tables it touches.
    """

    _NAMES = {
        "sales": "nft_sales",
        "assets": "nft_assets",
        "collections": "nft_collections",
        "accounts": "nft_accounts",
    }

    def __init__(
        self,
        sales: DataFrame | None = None,
        assets: DataFrame | None = None,
        collections: DataFrame | None = None,
        accounts: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        self._tables = {"sales": sales, "assets": assets, "collections": collections, "accounts": accounts}
        self._loader = loader

    def table(self, name: str) -> DataFrame:
        """A table by its stored name, such as ``nft_sales``."""
        return self._get({stored: role for role, stored in self._NAMES.items()}[name])

    def _get(self, role: str) -> DataFrame:
        if self._tables[role] is None:
            if self._loader is None:
                raise ValueError(f"no {role} table given")
            self._tables[role] = self._loader(self._NAMES[role])
        return self._tables[role]

    @property
    def sales(self) -> DataFrame:
        return self._get("sales")

    @property
    def assets(self) -> DataFrame:
        return self._get("assets")

    @property
    def collections(self) -> DataFrame:
        return self._get("collections")

    @property
    def accounts(self) -> DataFrame:
        return self._get("accounts")


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS[name]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if name == "nft_sales" and SALE_DATE in df.columns:
        cols.append(F.col(SALE_DATE))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``: ``<name>.parquet`` or a ``<name>`` folder.

    Columns are cast to the declared schema.  A sales folder written by this
    package keeps its ``sale_date`` partition column for pruning.
    """
    configure(spark)
    root = root.rstrip("/")
    last_error: AnalysisException | None = None
    for path in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            return _conform(spark.read.parquet(path), name)
        except AnalysisException as error:
            last_error = error
    raise last_error


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The four warehouse tables stored under ``root``, each read when first used."""
    return Warehouse(loader=lambda name: read_table(spark, root, name))
