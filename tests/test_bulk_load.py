"""CSV exports round-trip and the constraint-checked bulk load."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mintscope import jobs, schemas
from mintscope.operators.bulk_load import load_exports
from mintscope.operators.constraints import ConstraintViolation, check_constraints
from mintscope.sources.csv_exports import EXPORT_FILES, load_csv_tables, write_export
from mintscope.sources.warehouse import Warehouse


def _tables(spark):
    # Rows made up for the test, with quoted empty text, embedded JSON and a
    # multi-line description.
    accounts = spark.createDataFrame(
        [(1, "", "0xa", '{"k": "v, \\"q\\""}'), (2, None, "0xb", None)], schemas.ACCOUNTS
    )
    collections = spark.createDataFrame([(1, "s", "Name, Inc", "u", "{}")], schemas.COLLECTIONS)
    assets = spark.createDataFrame(
        [(5, "n", 1, "line one\nline \"two\"", datetime(2021, 1, 2), "au", None, 2, '{"image_url": null}')],
        schemas.ASSETS,
    )
    sales = spark.createDataFrame(
        [(9, datetime(2021, 3, 4, 5, 6, 7, 123456), 5, 1, "dutch", "0xc", Decimal(10**20), "ETH", 1.25, 1, 1, 2, 2)],
        schemas.SALES,
    )
    return {"nft_accounts": accounts, "nft_collections": collections, "nft_assets": assets, "nft_sales": sales}


def test_csv_round_trip(spark, scratch):
    tables = _tables(spark)
    for name, df in tables.items():
        write_export(df, f"{scratch}/{EXPORT_FILES[name]}")
    back = load_csv_tables(spark, scratch)
    for name, df in tables.items():
        assert back[name].schema == df.schema
        assert sorted(back[name].collect()) == sorted(df.collect()), name


def test_load_writes_checked_tables(spark, scratch):
    report = load_exports(spark, _tables(spark), f"{scratch}/wh").collect()
    assert {(r.table_name, r.rows_read, r.rows_written) for r in report} == {
        ("nft_accounts", 2, 2), ("nft_collections", 1, 1), ("nft_assets", 1, 1), ("nft_sales", 1, 1)
    }


def test_load_refuses_violations(spark, scratch):
    tables = _tables(spark)
    tables["nft_sales"] = tables["nft_sales"].withColumn("asset_id", F.lit(404).cast("bigint"))
    with pytest.raises(ConstraintViolation):
        load_exports(spark, tables, f"{scratch}/wh")
    import os

    assert not os.path.exists(f"{scratch}/wh")


def test_constraint_rules_count_rows(spark):
    t = _tables(spark)
    dup = t["nft_accounts"].unionByName(t["nft_accounts"].filter(F.col("id") == 1))
    db = Warehouse(sales=t["nft_sales"], assets=t["nft_assets"], collections=t["nft_collections"], accounts=dup)
    got = {(r.table_name, r.rule): r.violations for r in check_constraints(db).collect()}
    assert len(got) == 21
    assert got[("nft_accounts", "id_unique")] == 2 and got[("nft_accounts", "address_unique")] == 2
    assert sum(got.values()) == 4


def test_csv_load_job_on_given_tables(spark, data_dir):
    report = {r.table_name: (r.rows_read, r.rows_written) for r in jobs.warehouse_csv_load(spark, f"{data_dir}/sf0.001").collect()}
    assert all(read == written for read, written in report.values())
