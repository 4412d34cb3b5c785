"""Continuous versions of the shop's jobs on Structured Streaming.

Every stream runs its micro-batches through ``foreachBatch`` into a
``TableStore`` and tags each write with the stream's checkpoint and batch id.  Spark's checkpoint
records which batches ran; if a batch is replayed after a stop, writes that
already carry its tag are skipped, so no row is written twice.

* ``parse_request_log``: stateless; each batch is parsed and appended.
* ``product_sales`` and ``daily_sales``: the state remembers the lines already
  counted (``dropDuplicates``) and the products or orders already seen; only new
  ones pass, and each batch's changes are summed into a result table with one row
  per product or day.
* ``recent_sales``: a small state per order or range of orders (``applyInPandasWithState``), from
  which an order goes once its date has left the reported days.
* ``register_customers`` and ``place_orders``: decisions depend on every
  earlier request, so each batch is decided against the tables as the
  previous batches left them (taken addresses, stock, key counters).
  Requests count in ``request_id`` order.  When one comes in after a
  later one was decided, everything that the stream has received is decided
  again and takes the place of the earlier results, so the end result never depends on how
  requests were split into batches.  That costs as much as one batch job over
  the stream so far; requests in order cost only their own batch.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shopledger.functions.money import ratio_to_cents
from shopledger.operators.sales import recent_days
from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.sources.tables import unique_orders


def _batch(checkpoint: str, batch_id: int) -> str:
    """The name of a micro-batch: batch numbers start anew in every stream and checkpoint folder."""
    return f"{checkpoint.rstrip('/')}/{batch_id}"


# State grows with all orders so far, so it is kept on local disk and not in the executors' memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows kept would look up every row once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(stream: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Starts the stream, with ``STATE_SETTINGS`` where the session has no settings of its own."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    conf = stream.sparkSession.conf
    missing = [name for name in STATE_SETTINGS if conf.get(name, None) is None]
    try:
        for name in missing:
            conf.set(name, STATE_SETTINGS[name])
        return writer.start()  # the stream goes on with a copy of the session's settings
    finally:
        for name in missing:
            conf.unset(name)


def parse_request_log(log_stream: DataFrame, store: TableStore, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Continuously routes logged calls and appends typed requests and quarantined bodies."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        jobs.parse_request_log(batch, store, tag=_batch(checkpoint, batch_id), append=True)

    return _start(log_stream, handle, checkpoint, trigger)


def _merge_totals(store: TableStore, name: str, deltas: DataFrame, key: str, sums: list[str],
                  lows: list[str], highs: list[str], tag: str) -> None:
    """Adds a batch's per-key changes to the running totals table ``name``."""
    if store.has_tag(name, tag):
        return
    batch = deltas.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums],
                                    *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs])
    if store.exists(name):
        current = store.read(name, without_tag=tag)
        joined = current.alias("a").join(batch.alias("b"), key, "full")
        merged = joined.select(
            key,
            *[(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).cast(
                batch.schema[c].dataType).alias(c) for c in sums],
            *[F.least(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in lows],
            *[F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in highs])
    else:
        merged = batch
    store.write(merged, name, tag=tag)


# What an order's lines add to a running table: the order itself counts once, each line once.
MARK = ["order_id", "counts", "id"]


def _marks(lines: DataFrame, once: str, keep: list[str]) -> DataFrame:
    """Two rows per line: one that counts the line and one that counts its order once per ``once``.

    Removing rows repeated in ``MARK`` then leaves each line and each order exactly once.  Columns:
    ``MARK``, ``keep``, and ``orders``, ``units``, ``cents`` and ``priced`` to be added up.
    """
    cents = (F.col("price") * 100 * F.col("quantity")).cast("decimal(38,0)")
    none = F.lit(0).cast("bigint")

    def mark(counts: str, of: Column, orders: Column, units: Column, cents: Column, priced: Column) -> Column:
        return F.struct(F.lit(counts).alias("counts"), of.cast("bigint").alias("id"), orders.alias("orders"),
                        units.cast("bigint").alias("units"), cents.alias("cents"), priced.alias("priced"))

    both = F.array(
        mark("line", F.col("order_item_id"), none, F.col("quantity"), F.coalesce(cents, F.lit(0).cast("decimal(38,0)")),
             F.col("price").isNotNull().cast("bigint")),
        mark("order", F.expr(once), none + 1, none, F.lit(0).cast("decimal(38,0)"), none))
    return lines.where("order_item_id IS NOT NULL").select("order_id", *keep, F.inline(both))


def product_sales(items_stream: DataFrame, orders: DataFrame, products: DataFrame, store: TableStore,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-product sales as order lines stream in; orders and products are read whole.

    The state holds the line ids already counted and the products already seen
    on each order.  A line repeated in a later batch is recognised there and
    adds nothing, and a product counts one order the first time it appears on
    that order.
    """
    heads = unique_orders(orders).select("order_id", "order_date")
    known = products.select("product_id")
    lines = (items_stream.select("order_item_id", "order_id", "product_id", "quantity", "price")
             .join(heads, "order_id").join(known, "product_id"))
    deltas = (_marks(lines, "product_id", ["product_id", "order_date"]).dropDuplicates(MARK)
              .withColumns({"first_date": F.col("order_date"), "last_date": F.col("order_date")}))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_totals(store, "product_sales_totals", batch, "product_id",
                      ["orders", "units", "cents", "priced"], ["first_date"], ["last_date"], _batch(checkpoint, batch_id))

    return _start(deltas, handle, checkpoint, trigger)


def product_sales_view(store: TableStore, products: DataFrame) -> DataFrame:
    """The running totals in the shape of the product sales profile."""
    totals = store.read("product_sales_totals")
    turnover = F.when(F.col("priced") > 0, (F.col("cents") / 100).cast("decimal(31,2)"))
    return (totals.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
            .select("product_id", "product_name", F.col("orders").alias("order_count"),
                    F.col("units").alias("units_sold"), turnover.alias("turnover"),
                    ratio_to_cents(turnover, F.col("units")).alias("avg_unit_price"),
                    F.col("first_date").alias("first_sold_date"), F.col("last_date").alias("last_sold_date")))


def daily_sales(orders_stream: DataFrame, items_stream: DataFrame, store: TableStore, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Daily sales kept current while orders and lines stream in, in any order.

    The stream's state holds the orders and lines already counted.  The table
    ``daily_sales_orders`` gets one row per batch and order with the order's date, if it
    arrived, and what the batch adds to it.  Lines that arrive before their order wait there
    and count, under the order's own date, once the order arrives, so late rows are never dropped.
    """
    none = F.lit(0).cast("bigint")
    placed = orders_stream.select("order_id", F.lit("placed").alias("counts"), none.alias("id"), none.alias("orders"),
                                  none.alias("units"), F.lit(0).cast("decimal(38,0)").alias("cents"),
                                  none.alias("priced"), "order_date")
    lines = items_stream.withColumn("order_date", F.lit(None).cast("date"))
    new = (_marks(lines, "0", ["order_date"]).unionByName(placed).where("order_id IS NOT NULL").dropDuplicates(MARK)
           .select("order_id", "order_date", (F.col("counts") == "placed").cast("bigint").alias("orders_placed"),
                   F.col("orders").alias("orders_with_lines"), "units", "cents", "priced"))
    sums = ["orders_placed", "orders_with_lines", "units", "cents", "priced"]

    def per_order(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(F.max("order_date").alias("order_date"), *[F.sum(c).alias(c) for c in sums])

    def handle(batch: DataFrame, batch_id: int) -> None:
        name, tag = "daily_sales_orders", _batch(checkpoint, batch_id)
        if not store.has_tag(name, tag):
            store.append(per_order(batch), name, tag=tag)
        added = store.read_tagged(name, tag)
        before = per_order(store.read(name, added.schema, without_tag=tag).join(added.select("order_id"), "order_id",
                                                                                "left_semi"))
        waited = F.col("before.order_date").isNull()
        deltas = added.alias("added").join(before.alias("before"), "order_id", "left").select(
            F.coalesce("before.order_date", "added.order_date").alias("order_date"),
            *[(F.col(f"added.{c}") + F.when(waited, F.coalesce(f"before.{c}", F.lit(0))).otherwise(0))
              .cast(added.schema[c].dataType).alias(c) for c in sums]).where("order_date IS NOT NULL")
        _merge_totals(store, "daily_sales_totals", deltas, "order_date", sums, [], [], tag)

    return _start(new, handle, checkpoint, trigger)


def daily_sales_view(store: TableStore) -> DataFrame:
    totals = store.read("daily_sales_totals")
    return totals.select(
        "order_date", "orders_placed", "orders_with_lines", F.col("units").alias("units_sold"),
        F.when(F.col("priced") > 0, (F.col("cents") / 100).cast("decimal(31,2)")).alias("turnover"))


DAY_MS = 24 * 60 * 60 * 1000
RECENT_DELTA = "dated_ms bigint, product_id bigint, orders bigint, units bigint, cents bigint, priced bigint"
# The state of orders kept together: each table's rows as the bytes of a numpy array.
RECENT_STATE = "orders binary, lines binary"
KEPT_ORDER = np.dtype([(name, "i8") for name in ("id", "dated_ms", "until_ms")])
KEPT_LINE = np.dtype([(name, "i8") for name in ("id", "order_item_id", "product_id", "units", "cents", "priced", "counted")])


def _records(frame: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    """The columns of ``frame`` that ``kind`` names, and zeros for the others."""
    records = np.zeros(len(frame), kind)
    for name in kind.names:
        if name in frame:
            records[name] = frame[name]
    return records


def _first_of_each(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row of each distinct combination of values."""
    by_value = np.lexsort(columns)
    first = np.ones(len(by_value), bool)
    first[1:] = np.any([c[by_value][1:] != c[by_value][:-1] for c in columns], axis=0)
    marks = np.empty_like(first)
    marks[by_value] = first
    return marks


def recent_sales(orders_stream: DataFrame, items_stream: DataFrame, store: TableStore, checkpoint: str,
                 n: int = 30, trigger: dict | None = None, orders_per_state: int = 1) -> StreamingQuery:
    """Each product's sales of the last ``n`` days, kept right while orders and lines arrive and time passes.

    Time is the latest order date that has arrived.  State per order: its date, the lines
    already counted, and lines that came before the order.  It is forgotten
    once the order has left the ``n`` days and ``n`` days of order dates have passed since
    its last row came.  Only lines without their order stay, as it might still come: those
    whose order never does, and those that come after their order was forgotten.
    The table ``recent_sales_days`` holds sums per day and product, so whole days drop
    out as time passes; a row without a product marks a day on which orders were placed.

    ``orders_per_state`` neighbouring order ids share one state, which each batch reads and writes whole
    with one Python call.  1 suits a trickle of orders; batches of millions need thousands.  It must
    stay the same for a checkpoint folder.
    """
    n = recent_days(n)
    dated = F.col("order_date").cast("timestamp")
    none = [F.lit(0).cast("bigint").alias(name) for name in ("order_item_id", "product_id", "units", "cents", "priced")]
    # An order without a date counts on no day, like one of 1970.
    heads = orders_stream.select(F.col("order_id").alias("id"), F.lit(True).alias("is_order"),
                                 F.coalesce(F.unix_millis(dated), F.lit(0)).alias("dated_ms"), *none,
                                 F.lit(None).cast("timestamp").alias("clock"))
    # Spark drops rows behind the clock.  An old order must still reach its waiting lines to clear
    # them, so the rows that move the clock are rows of their own, which go no further.
    ticks = heads.select(*[c for c in heads.columns if c != "clock"],
                         F.timestamp_millis("dated_ms").alias("clock")).where("dated_ms > 0")
    cents = (F.col("price") * 100 * F.col("quantity")).cast("bigint")
    lines = items_stream.where("order_item_id IS NOT NULL AND product_id IS NOT NULL").select(
        F.col("order_id").alias("id"), F.lit(False).alias("is_order"), F.lit(0).cast("bigint").alias("dated_ms"),
        "order_item_id", "product_id", F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(cents, F.lit(0)).alias("cents"), cents.isNotNull().cast("bigint").alias("priced"),
        F.lit(None).cast("timestamp").alias("clock"))
    rows = (heads.unionByName(ticks).unionByName(lines).where("id IS NOT NULL")
            .withWatermark("clock", f"{n + 1} days").where("clock IS NULL")
            .withColumn("order_id", F.col("id") - F.pmod("id", F.lit(orders_per_state))))

    def track_orders(key, frames, state):
        passed_ms = state.getCurrentWatermarkMs()
        orders, lines = state.get if state.exists else (b"", b"")
        orders, lines = [np.frombuffer(orders, KEPT_ORDER)], [np.frombuffer(lines, KEPT_LINE)]
        for frame in () if state.hasTimedOut else frames:
            is_order = frame["is_order"].to_numpy(bool)
            orders.append(_records(frame[is_order], KEPT_ORDER))
            lines.append(_records(frame[~is_order], KEPT_LINE))
        came = np.concatenate([rows["id"] for rows in orders[1:] + lines[1:]] or [[]])
        orders, lines = np.concatenate(orders), np.concatenate(lines)
        orders = orders[np.unique(orders["id"], return_index=True)[1]]
        lines = lines[_first_of_each(lines["order_item_id"], lines["id"])]

        touched, recent = np.isin(orders["id"], came), orders["dated_ms"] > passed_ms
        orders["until_ms"][touched] = np.maximum(orders["dated_ms"][touched], passed_ms + n * DAY_MS)
        days = np.unique(orders["dated_ms"][touched & recent])
        if len(days):
            yield pd.DataFrame({"dated_ms": days, "product_id": None, "orders": 0, "units": 0, "cents": 0, "priced": 0})
        counts = np.isin(lines["id"], orders["id"][recent])
        new = counts & (lines["counted"] == 0)
        if new.any():
            first = _first_of_each(lines["product_id"], lines["id"])[new]
            sold = lines[new]
            yield pd.DataFrame({"dated_ms": orders["dated_ms"][np.searchsorted(orders["id"], sold["id"])],
                                "product_id": sold["product_id"], "orders": first.astype("i8"),
                                **{name: sold[name] for name in ("units", "cents", "priced")}})

        lines["counted"] = counts
        lines = lines[counts | ~np.isin(lines["id"], orders["id"])]
        orders = orders[orders["until_ms"] > passed_ms]
        if len(orders) or len(lines):
            state.update((orders.tobytes(), lines.tobytes()))
        else:
            state.remove()
        if len(orders):
            state.setTimeoutTimestamp(int(orders["until_ms"].min()))

    deltas = rows.groupBy("order_id").applyInPandasWithState(
        track_orders, RECENT_DELTA, RECENT_STATE, "append", GroupStateTimeout.EventTimeTimeout).select(
        F.timestamp_millis("dated_ms").cast("date").alias("order_date"), "product_id", "orders", "units", "cents", "priced")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name, tag = "recent_sales_days", _batch(checkpoint, batch_id)
        if store.has_tag(name, tag):
            return
        if store.exists(name):
            batch = _last_days(store.read(name), n).unionByName(batch)
        sums = [F.sum(c).alias(c) for c in ("orders", "units", "cents", "priced")]
        store.write(batch.groupBy("order_date", "product_id").agg(*sums), name, tag=tag)

    return _start(deltas, handle, checkpoint, trigger)


def _last_days(days: DataFrame, n: int) -> DataFrame:
    """The rows of the last ``n`` days before the latest one."""
    latest = days.agg(F.max("order_date")).first()[0]
    return days.where(F.col("order_date") >= F.date_sub(F.lit(latest), n))


def recent_sales_view(store: TableStore, products: DataFrame, n: int = 30) -> DataFrame:
    """The sales of the last ``n`` days in the shape of the recent sales report; ``n`` as given to the stream."""
    totals = (_last_days(store.read("recent_sales_days"), recent_days(n)).where("product_id IS NOT NULL")
              .groupBy("product_id").agg(*[F.sum(c).alias(c) for c in ("orders", "units", "cents", "priced")]))
    return (totals.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
            .select("product_id", "product_name", F.col("orders").alias("order_count"),
                    F.col("units").alias("units_sold"),
                    F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(31,0)") / 100).cast("decimal(31,2)"))
                    .alias("turnover")))


def _decide_in_order(store: TableStore, batch: DataFrame, arrived: str, outcomes: str, job: str, tag: str,
                     decide) -> None:
    """Calls ``decide(requests, redo)`` with the batch, or with all requests so far if one of the batch is late.

    The requests are kept in the table ``arrived``; ``outcomes`` is the job's table of decisions.
    """
    if not store.has_tag(arrived, tag):
        store.append(batch, arrived, tag=tag)
    new = store.read_tagged(arrived, tag)
    first = new.agg(F.min("request_id")).first()[0]
    decided = jobs.highest_key(store, outcomes, "request_id", jobs.batch_tag(job, tag))
    if first is not None and first <= decided:
        decide(store.read(arrived).dropDuplicates(["request_id"]), True)
    else:
        decide(new, False)


def register_customers(signups_stream: DataFrame, store: TableStore, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Registers sign-ups as they arrive; addresses taken in earlier batches stay taken."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _batch(checkpoint, batch_id)
        _decide_in_order(store, batch, "signups_arrived", "registrations", "register_customers", tag,
                         lambda requests, redo: jobs.register_customers(store, requests, tag, redo))

    return _start(signups_stream, handle, checkpoint, trigger)


def place_orders(requests_stream: DataFrame, store: TableStore, as_of: dt.date, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Places order requests as they arrive, carrying stock and key counters between batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _batch(checkpoint, batch_id)
        _decide_in_order(store, batch, "order_requests_arrived", "placement_outcomes", "place_orders", tag,
                         lambda requests, redo: jobs.place_orders(store, requests, as_of, tag, redo))

    return _start(requests_stream, handle, checkpoint, trigger)
