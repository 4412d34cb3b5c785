"""Array expressions over a single row's text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` or its lambdas use it."""
    return F.get(F.transform(F.array(value), body), 0)


def indexes(size: Column) -> Column:
    """0 .. size - 1; an empty array for 0 or less."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.expr("CAST(array() AS array<int>)"))
