"""Ordered aggregates: value at the first or last key, arg-max rows, medians.

``first_value``/``last_value`` are ``min_by``/``max_by`` on a struct key
that ends in a unique tie-breaker, so the result does not depend on the
order rows arrive in.  Rows whose main key is NULL never win.  They are
declarative aggregates with partial aggregation, so a hot group is
combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inverse relative rank error of the median summary: the rank found is
# within n/1000 of the target, so exact below 1000 values per group.
MEDIAN_ACCURACY = 1_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key(key: Column | str, *tiebreak: Column | str) -> Column:
    key = _col(key)
    return F.when(key.isNotNull(), F.struct(key, *[_col(t) for t in tiebreak]))


def first_value(value: Column | str, key: Column | str, *tiebreak: Column | str) -> Column:
    """``value`` of the row with the smallest ``(key, *tiebreak)``."""
    return F.min_by(value, _key(key, *tiebreak))


def last_value(value: Column | str, key: Column | str, *tiebreak: Column | str) -> Column:
    """``value`` of the row with the largest ``(key, *tiebreak)``."""
    return F.max_by(value, _key(key, *tiebreak))


def top_row(value: Column | str, key: Column | str, *tiebreak: Column | str) -> Column:
    """Alias of :func:`last_value` for arg-max reads such as the priciest sale."""
    return last_value(value, key, *tiebreak)


def lower_median(value: Column | str) -> Column:
    """Lower median of the non-NULL values (rank ceil(n/2)); NULL when none.

    A bounded-memory quantile summary: exact for small groups and within
    n/1000 ranks above, so one hot group never has to be held whole.
    """
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)
