"""Exact sums of monetary amounts.

Spark widens the sum of a ``decimal(12,2)`` past 18 digits, which requires arbitrary-precision
arithmetic for every row. Summing cents as 64-bit integers gives the same result much faster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripflow.functions.common import ColumnOrName, as_column
from tripflow.schemas import MONEY_TOTAL

_LOW_BITS = 20


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents. Exact for up to 15 digits, the precision of a double."""
    return F.rint(as_column(amount).cast("double") * 100).cast("long")


def sum_cents(cents: ColumnOrName) -> Column:
    """Sum a column of cents into a decimal amount, or null if it has no non-null values.

    High and low bits are summed separately to avoid overflow, even for trillions of maximum amounts.
    """
    value = as_column(cents)
    high_sum = F.sum(F.shiftright(value, _LOW_BITS)).cast(DecimalType(20, 0))
    low_sum = F.sum(value.bitwiseAND((1 << _LOW_BITS) - 1))
    return ((high_sum * (1 << _LOW_BITS) + low_sum) / 100).cast(MONEY_TOTAL)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum per-trip amounts, returning null if there are no non-null values."""
    return sum_cents(to_cents(amount))


def sum_totals(total: ColumnOrName) -> Column:
    """Sum pre-aggregated totals, which are few but may exceed the precision of ``sum_money``."""
    return F.sum(total).cast(MONEY_TOTAL)


def coalesce_zero(total: ColumnOrName) -> Column:
    """Replace a null monetary total with 0."""
    return F.coalesce(total, F.lit(0).cast(MONEY_TOTAL))
