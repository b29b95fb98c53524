"""Column expressions for prices.

Prices arrive with 2 or 4 decimals.  Trailing means are taken over whole
price units of 1/10,000 so that they are exact: the sum of integers does not
depend on the order Spark adds them in, and a constant series has a mean
equal to its close.  ``price_scale=None`` switches to plain double means for
prices with finer steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SCALE = 10_000


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    col = as_column(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def price_units(c: str | Column, price_scale: int = PRICE_SCALE) -> Column:
    """The price as a whole number of 1/price_scale steps (BIGINT); null and NaN give null."""
    return F.floor(nan_to_null(c) * F.lit(float(price_scale)) + F.lit(0.5)).cast("long")


def units_mean(unit_sum: Column, n: Column, price_scale: int = PRICE_SCALE) -> Column:
    """Mean price from a sum of price units and a count; null when n is 0."""
    return F.when(n > 0, unit_sum / n / F.lit(float(price_scale)))
