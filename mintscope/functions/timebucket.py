"""Fixed-width time buckets and relative time ranges.

Buckets count whole widths from Monday 2000-01-03 00:00 UTC, so daily
buckets start at midnight and weekly buckets on Monday.  The arithmetic is
on epoch microseconds and stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday 2000-01-03 00:00:00 UTC in microseconds since the epoch.
BUCKET_ORIGIN_MICROS = 946_857_600_000_000

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}

_INTERVAL = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")


def _parse(text: str) -> tuple[int, str]:
    match = _INTERVAL.match(text.lower())
    if not match:
        raise ValueError(f"not an interval: {text!r}")
    return int(match.group(1)), match.group(2)


def width_micros(width: str | int) -> int:
    """Width of a bucket such as ``'15 minutes'`` or ``'1 week'`` in microseconds."""
    if isinstance(width, int):
        return width
    count, unit = _parse(width)
    if unit not in _UNIT_MICROS:
        raise ValueError(f"bucket widths are fixed; cannot use {width!r}")
    return count * _UNIT_MICROS[unit]


def time_bucket(width: str | int, ts: Column | str) -> Column:
    """Start of the fixed-width bucket holding ``ts``; NULL stays NULL."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    offset = F.pmod(micros - F.lit(BUCKET_ORIGIN_MICROS), F.lit(width_micros(width)))
    return F.timestamp_micros(micros - offset)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def day_bucket(ts: Column | str) -> Column:
    """Midnight UTC of the day holding ``ts``."""
    return time_bucket("1 day", ts)


def week_bucket(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return time_bucket("1 week", ts)


def to_utc_timestamp_literal(value: datetime | date | str) -> Column:
    """A timestamp literal; naive values and ISO text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc))


def interval_before(ts: Column, lookback: str) -> Column:
    """``ts`` minus an interval such as ``'2 weeks'`` or ``'3 months'``.

    Months and years are calendar units (31 March less a month is
    28 February); smaller units are exact durations.
    """
    count, unit = _parse(lookback)
    if unit in ("month", "year"):
        months = count * (12 if unit == "year" else 1)
        return ts - F.expr(f"INTERVAL '{months}' MONTH")
    seconds = width_micros(f"{count} {unit}") // 1_000_000
    return ts - F.expr(f"INTERVAL '{seconds}' SECOND")
