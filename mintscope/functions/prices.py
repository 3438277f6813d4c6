"""Prices from integer amounts in base units of a token.

``amount`` is integer text (it may exceed 64 bits) and ``decimals`` the
token's decimal places.  Scaling builds the decimal literal
``<amount>E-<decimals>`` and casts it, which gives the nearest double
without any fixed-precision intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DECIMALS = 18


def scaled_price(amount: Column, decimals: Column) -> Column:
    """``amount / 10^decimals`` as the nearest double; NULL amount gives NULL."""
    exponent = F.coalesce(decimals, F.lit(DEFAULT_DECIMALS)).cast("string")
    return F.concat(amount, F.lit("E-"), exponent).cast("double")


def legacy_scaled_price(amount: Column, decimals: Column) -> Column:
    """The older scaling rule, kept for audits.

    An amount shorter than 18 characters is always divided by 10^18,
    whatever the token's decimals; a longer one is divided by 10^decimals,
    and zero decimals fail under that rule (NULL here).
    """
    digits = F.coalesce(decimals, F.lit(DEFAULT_DECIMALS))
    short = F.concat(amount, F.lit("E-18")).cast("double")
    return (
        F.when(amount.isNull(), F.lit(None).cast("double"))
        .when(F.length(amount) < DEFAULT_DECIMALS, short)
        .when(digits == 0, F.lit(None).cast("double"))
        .otherwise(scaled_price(amount, digits))
    )
