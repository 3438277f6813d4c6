"""Column expressions shared by the operators: time buckets, lookbacks,
ordered first/last values, medians, price scaling and JSON text fields."""

from mintscope.functions.jsontext import json_text
from mintscope.functions.links import image_link
from mintscope.functions.ordered import first_value, last_value, lower_median, top_row
from mintscope.functions.prices import legacy_scaled_price, scaled_price
from mintscope.functions.timebucket import (
    day_bucket,
    interval_before,
    time_bucket,
    to_utc_timestamp_literal,
    week_bucket,
)

__all__ = [
    "day_bucket",
    "first_value",
    "image_link",
    "interval_before",
    "json_text",
    "last_value",
    "legacy_scaled_price",
    "lower_median",
    "scaled_price",
    "time_bucket",
    "to_utc_timestamp_literal",
    "top_row",
    "week_bucket",
]
