"""Pieces of reference SQL (DuckDB dialect) shared by the query modules.

The reference SQL states what a query returns for its default parameters;
the tests run it over the same tables and compare.  Buckets are computed
from epoch microseconds so that they do not depend on a session time zone.
"""

from __future__ import annotations

DAY_US = 86_400_000_000
WEEK_US = 7 * DAY_US
ORIGIN_US = 946_857_600_000_000  # Monday 2000-01-03 00:00:00 UTC


def bucket(width_us: int, column: str = "time") -> str:
    """SQL for the bucket start of ``column`` as a UTC wall-clock timestamp."""
    us = f"epoch_us({column})"
    return (
        f"make_timestamp({us} - ((({us} - {ORIGIN_US}) % {width_us}) + {width_us}) % {width_us})"
    )


DAY = bucket(DAY_US)
WEEK = bucket(WEEK_US)


def ts(text: str) -> str:
    """A UTC timestamp literal."""
    return f"TIMESTAMPTZ '{text}+00'"
