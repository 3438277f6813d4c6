"""Surrogate keys for new accounts and collections.

A new row's id is a 63-bit hash of its natural key, so a replayed batch
gets the same ids and no sequence has to be coordinated across tasks.  A
hash collision, with a stored id or inside the batch, fails the load
instead of merging two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ID = (1 << 63) - 1


class KeyCollisionError(RuntimeError):
    """Two natural keys hashed to the same surrogate id."""


def assign_surrogate_keys(rows: DataFrame, natural_key: str, namespace: str, name: str = "id") -> DataFrame:
    """Add ``name`` = non-negative 63-bit hash of (``namespace``, ``natural_key``)."""
    digest = F.xxhash64(F.lit(namespace), F.col(natural_key))
    return rows.withColumn(name, digest.bitwiseAND(F.lit(MAX_ID)))


def check_new_keys(new_rows: DataFrame, stored: DataFrame, name: str = "id") -> None:
    """Fail if a new id repeats inside ``new_rows`` or matches a stored id."""
    repeated = new_rows.groupBy(name).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise KeyCollisionError(f"new {name} values repeat inside the batch")
    # Probe the stored ids with the batch's few: the stored table is scanned,
    # not shuffled.
    clash = stored.select(name).join(new_rows.select(name), name, "left_semi")
    if not clash.isEmpty():
        raise KeyCollisionError(f"new {name} values collide with stored ones")
