"""Bulk load of warehouse exports with the constraints checked first.

The four exports are validated together; a single violation fails the
load before anything is written.  Otherwise every row is written
unchanged: dimensions as Parquet tables and sales partitioned by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope import sinks
from mintscope.operators.constraints import ConstraintViolation, check_constraints
from mintscope.sources.warehouse import Warehouse, read_table

ORDER = ("nft_accounts", "nft_collections", "nft_assets", "nft_sales")


def load_exports(spark: SparkSession, exports: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Check and write the exports under ``target_dir``; report rows read and written."""
    exports = {name: df.checkpoint(eager=True) for name, df in exports.items()}
    db = Warehouse(
        sales=exports["nft_sales"],
        assets=exports["nft_assets"],
        collections=exports["nft_collections"],
        accounts=exports["nft_accounts"],
    )
    broken = check_constraints(db).filter(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"nothing written; violations: {detail}")
    report = []
    for name in ORDER:
        path = f"{target_dir.rstrip('/')}/{name}"
        if name == "nft_sales":
            sinks.write_sales(exports[name], path, mode="overwrite")
        else:
            sinks.write_table(exports[name], path, mode="overwrite")
        written = read_table(spark, target_dir, name).count()
        report.append((name, exports[name].count(), written))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")
