"""Helpers to compare query results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ["nft_sales", "nft_assets", "nft_collections", "nft_accounts", "event_pages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple("" if x is None else f"{x:.9g}" if isinstance(x, float) else str(x) for x in row)


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str):
    frame = con.execute(sql).fetchdf()
    return list(frame.columns), [tuple(norm(v) for v in r) for r in frame.astype(object).itertuples(index=False)]


def assert_same_rows(got, want, ordered: bool = False):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    a = got if ordered else sorted(got, key=_key)
    b = want if ordered else sorted(want, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
