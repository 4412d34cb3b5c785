"""Exact money arithmetic on decimal columns.

Line values multiply an ``int`` quantity by a ``decimal(10,2)`` price, giving
``decimal(21,2)``; sums of them are ``decimal(31,2)``.  Averages round half
away from zero to cents.  Spark's decimal division keeps a limited number of
fraction digits and rounds there first, which can move a result that lies just
below a half cent up to it, so ``ratio_to_cents`` divides in whole cents with
an exact remainder instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_MONEY = "decimal(31,2)"


def line_value(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity × unit price as ``decimal(21,2)``; NULL when the price is NULL."""
    return (F.col(quantity) if isinstance(quantity, str) else quantity).cast("decimal(10,0)") * (
        F.col(price) if isinstance(price, str) else price)


def ratio_to_cents(amount: Column, count: Column, result_type: str = SUM_MONEY) -> Column:
    """``amount / count`` rounded half away from zero to 2 places, exactly.

    ``amount`` is a decimal with scale 2, ``count`` an integer.  NULL when
    either is NULL or ``count`` is 0.
    """
    cents = (amount * 100).cast("decimal(38,0)")
    divisor = F.nullif(count.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    sign = F.when((cents < 0) != (divisor < 0), F.lit(-1)).otherwise(F.lit(1))
    twice = F.abs(cents) * 2 + F.abs(divisor)
    step = F.abs(divisor) * 2
    quotient = (twice - twice % step) / step
    return (quotient * sign / 100).cast(result_type)


def money_sum(value: Column) -> Column:
    """Sum of line values: NULLs add nothing, NULL when all are NULL."""
    return F.sum(value).cast(SUM_MONEY)
