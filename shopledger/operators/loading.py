"""Bulk loads that skip rows clashing with a unique key.

A batch is loaded in a given order; a row is kept unless a row already in the
table, or a row kept earlier in the batch, has the same value in any unique
key.  With one key the first row per value wins.  With several keys a row's
fate depends on whether the earlier rows it clashes with were themselves
kept, so ``skip_conflicts`` works in rounds on the rows still open.  A row
that comes first for each of its key values is kept, and the rows that share
a value with it are skipped.  Only rows whose earlier rivals are all still
open, or were skipped just now, go to the next round; in most loads that
is next to none.  The first row per value is an aggregate that combines
map-side, so a hot key value costs no more than any other.  Each round's
decisions are checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import broadcast_if_small
from shopledger.session import checkpoint_root


def skip_conflicts(batch: DataFrame, keys: list[str], order_col: str,
                   existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into kept rows and skipped rows.

    ``order_col`` gives the load order and must be unique once identical rows
    are removed (identical rows are one row).  NULL key values never clash.
    Returns ``(kept, skipped)``; both keep the batch's columns.
    """
    checkpoint_root(batch.sparkSession)
    rows = batch.dropDuplicates()
    if existing is not None:
        for key in keys:
            taken = broadcast_if_small(existing.select(key).where(F.col(key).isNotNull()).distinct(),
                                       bound_by=existing)
            rows = rows.join(taken.withColumn(f"_taken_{key}", F.lit(True)), key, "left")
        clash = reduce(lambda a, b: a | b, [F.col(f"_taken_{k}").isNotNull() for k in keys])
        rows = rows.withColumn("_kept", ~clash).drop(*[f"_taken_{k}" for k in keys])
    else:
        rows = rows.withColumn("_kept", F.lit(True))
    rows = rows.checkpoint(eager=True)
    kept = _first_come(rows.where("_kept").select(*dict.fromkeys([order_col, *keys])), keys, order_col)
    return (rows.join(kept, order_col, "left_semi").select(*batch.columns),
            rows.join(kept, order_col, "left_anti").select(*batch.columns))


def _first_come(open_rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The ``order_col`` of the rows that a serial load keeps."""
    firsts = [f"_first_{key}" for key in keys]
    kept, rounds = None, 0
    while True:
        rivals = open_rows
        for key, first in zip(keys, firsts):
            rivals = rivals.join(open_rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order_col).alias(first)),
                                 key, "left")
        leads = reduce(Column.__and__, [F.coalesce(F.col(first) == F.col(order_col), F.lit(True)) for first in firsts])
        rivals = rivals.withColumn("_leads", leads).checkpoint(eager=True)
        leaders = rivals.where("_leads").select(order_col)
        kept = leaders if kept is None else kept.unionByName(leaders)
        open_rows = rivals.where("NOT _leads").select(*open_rows.columns, *firsts)
        for first in firsts:  # the first row with this value was kept, so this one clashes
            open_rows = open_rows.join(leaders.withColumnRenamed(order_col, first), first, "left_anti")
        open_rows = open_rows.drop(*firsts).checkpoint(eager=True)
        if open_rows.isEmpty():
            return kept
        rounds += 1
        if rounds % 20 == 0:  # keeps the plan short when long chains of clashes take many rounds
            kept = kept.checkpoint(eager=True)
