"""Exact money arithmetic.

Prices arrive as doubles with at most a few decimals.  Sums of doubles depend
on row order, so a rounding tie could go either way from run to run.  Amounts
are therefore computed as decimals, summed exactly, and only the final,
rounded figure is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Ten decimals and 17 digits before them; times a quantity this still fits the widest decimal.
# A price beyond that is no price: its line has no amount, like a line without one.
PRICE_TYPE = DecimalType(27, 10)


def exact_price(price: Column | str) -> Column:
    """A unit price as an exact decimal (null stays null, and prices of 10^17 and more become null)."""
    return (F.col(price) if isinstance(price, str) else price).try_cast(PRICE_TYPE)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity * unit_price as an exact decimal; null when either is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast(DecimalType(10, 0)) * exact_price(price)


def to_money(amount: Column) -> Column:
    """Round an exact amount half away from zero to cents and return a double."""
    return F.round(amount, 2).cast("double")

