"""Exact decimal arithmetic on money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, exact: ``int * decimal(10,2)`` is ``decimal(21,2)``."""
    return _col(quantity) * _col(unit_price)


def money_sum(column: Column | str = "total_amount") -> Column:
    """Sum of money as ``decimal(20,2)``; NULL when every input is NULL."""
    return F.sum(column).cast("decimal(20,2)")


def money_sum_or_zero(column: Column | str = "total_amount") -> Column:
    """Sum of money that is 0 rather than NULL over no values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")


def average_in_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents, NULL for a zero count.

    Dividing the exact sum avoids the double rounding of ``round(avg(x), 2)``:
    Spark's decimal ``avg`` already rounds to six places.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), 2).cast("decimal(10,2)")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``numerator / denominator`` as a double, NULL for a zero denominator.

    Both sides are exact sums or counts; dividing them as doubles keeps about
    sixteen significant digits, where a decimal division would be cut to six
    decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
