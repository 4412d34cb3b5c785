"""Joins against dimension tables whose size is checked before broadcasting.

Fact rows (order lines) are skewed: one best seller can hold a large share of
all lines.  Shipping a dimension table to every task avoids shuffling the
facts by the skewed key at all, but only when the dimension is proven small.
``broadcast_if_small`` counts at most ``limit + 1`` rows of the dimension (each
task stops early, so the check costs little even on a huge table) and marks it
for broadcast only below the limit.  Above it the join stays a shuffle join,
where adaptive execution splits oversized partitions of the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT_SETTING = "shopledger.broadcast.maxRows"
DEFAULT_LIMIT = 1_000_000


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(LIMIT_SETTING, str(DEFAULT_LIMIT)))


_bounded_counts: dict[tuple, bool] = {}


def _at_most(source: DataFrame, limit: int) -> bool:
    """Whether ``source`` has at most ``limit`` rows; remembered per plan and input files.

    Parquet input files are immutable, so the answer for the same plan over
    the same files is computed once per process.  Frames without input files
    are always counted.
    """
    files = tuple(sorted(source.inputFiles()))
    key = (source.semanticHash(), files, limit) if files else None
    if key is not None and key in _bounded_counts:
        return _bounded_counts[key]
    answer = source.limit(limit + 1).count() <= limit
    if key is not None:
        _bounded_counts[key] = answer
    return answer


def broadcast_if_small(df: DataFrame, limit: int | None = None,
                       bound_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df`` unchanged.

    ``bound_by`` is a table that ``df`` is a projection, filter or distinct of;
    its row count bounds ``df``'s and is cheaper to check than computing ``df``.
    """
    limit = broadcast_limit(df) if limit is None else limit
    if _at_most(df if bound_by is None else bound_by, limit):
        return F.broadcast(df)
    return df
