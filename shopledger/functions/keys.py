"""Distributed running numbering.

New rows get surrogate keys that continue above the ones already issued, in a
given order (for example ``max(customer_id) + 1, + 2, ...`` by ascending
``request_id``).  A global ``row_number`` would pull every row into one task,
and ``monotonically_increasing_id`` depends on partitioning.  Instead the rows
are partitioned into consecutive ranges of the order column, cut where a sample
of its values says that the ranges hold about equally many rows: each range is
numbered on its own, and the ranges are shifted by the running total of the
ranges before them, taken over a table with one row per range.  Gaps in the
order column, such as one far-off id, do not change how many rows a range holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopledger.session import stored


def in_ranges(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``_range``: consecutive numbers of similar-sized ranges of ``order_col``.

    The cuts come from a sample, so the result is stored: a task run again
    after an executor is lost must see the same ranges.  Without ``buckets``
    adaptive execution picks the number of ranges by the size of the data.
    """
    ranged = df.repartitionByRange(order_col) if buckets is None else df.repartitionByRange(buckets, order_col)
    return stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")


def exclusive_running_sum(df: DataFrame, order_col: str, weight: Column, out_col: str,
                          buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows with a smaller ``order_col``.

    ``order_col`` must be a column with distinct, non-NULL values.
    ``weight`` is a non-NULL integer expression.
    """
    tagged = in_ranges(df.withColumn("_weight", weight.cast("bigint")), order_col, buckets)
    per_range = tagged.groupBy("_range").agg(F.sum("_weight").alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, that is per task, so broadcasting it is bounded.
    offsets = per_range.select(
        "_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_range_offset"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.col("_range_offset")
                                  + F.coalesce(F.sum("_weight").over(inside), F.lit(0))).cast("bigint"))
            .drop("_range", "_weight", "_range_offset"))


def assign_keys(df: DataFrame, order_col: str, start: Column | int, out_col: str,
                where: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Number the rows matching ``where`` as ``start + 1, start + 2, ...`` by ``order_col``.

    Rows not matching ``where`` get NULL and use up no number.
    """
    chosen = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    numbered = exclusive_running_sum(df, order_col, F.when(chosen, 1).otherwise(0), "_before", buckets)
    base = F.lit(start) if isinstance(start, int) else start
    return (numbered.withColumn(out_col, F.when(chosen, base + F.col("_before") + 1).cast("bigint"))
            .drop("_before"))


def max_key(df: DataFrame, key: str) -> int:
    """Highest issued key, 0 for an empty table (one aggregate row to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
