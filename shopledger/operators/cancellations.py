"""Cancelling orders: which requests count, what returns to stock and what is refunded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import broadcast_if_small
from shopledger.functions.money import SUM_MONEY, line_value, money_sum
from shopledger.sources.tables import unique_lines


@dataclass(frozen=True)
class Cancellation:
    """``report``: one row per request; ``cancelled``: order_id, request_id; ``products``: with the new stock."""

    report: DataFrame
    cancelled: DataFrame
    products: DataFrame


def cancel_orders(requests: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                  cancelled_before: DataFrame | None = None) -> Cancellation:
    """Decides cancellation requests in ascending request_id.

    A request reaches only an order of its own customer, else it is
    ``not_found``.  The first request for an order cancels it, unless
    ``cancelled_before`` (order_id) holds it; the others are
    ``already_cancelled``.  Units return to stock for products that exist; the
    refund covers all lines at the price paid.
    """
    asked = requests.select("request_id", "customer_id", "order_id")
    # Orders are cut down to the requested ones before anything is grouped.
    found = (orders.select("order_id", "customer_id")
             .join(broadcast_if_small(asked), ["order_id", "customer_id"])
             .select("request_id", "order_id").distinct())
    first = found.groupBy("order_id").agg(F.min("request_id").alias("request_id"))
    if cancelled_before is not None:
        first = first.join(cancelled_before.select("order_id"), "order_id", "left_anti")
    cancelled = first.checkpoint(eager=True)

    known = broadcast_if_small(products.select("product_id", F.lit(True).alias("_known")))
    lines = (unique_lines(items.join(broadcast_if_small(cancelled), "order_id"))
             .join(known, "product_id", "left").checkpoint(eager=True))
    back = F.when(F.col("_known"), F.col("quantity"))
    sums = lines.groupBy("request_id").agg(F.sum(back).alias("units"), money_sum(line_value()).alias("paid"))
    status = (F.when(F.col("_cancelled"), "cancelled").when(F.col("_found"), "already_cancelled")
              .otherwise("not_found"))
    report = (asked
              .join(found.select("request_id", F.lit(True).alias("_found")), "request_id", "left")
              .join(cancelled.select("request_id", F.lit(True).alias("_cancelled")), "request_id", "left")
              .join(sums, "request_id", "left")
              .select("request_id", "customer_id", "order_id", status.alias("status"),
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("units_returned"),
                      F.coalesce("paid", F.lit(0)).cast(SUM_MONEY).alias("refund")))

    returned = lines.where("_known").groupBy("product_id").agg(F.sum("quantity").alias("_returned"))
    stock = (F.col("stock") + F.coalesce("_returned", F.lit(0))).cast(products.schema["stock"].dataType)
    restocked = (products.join(returned, "product_id", "left").withColumn("stock", stock)
                 .select(*products.columns))
    return Cancellation(report, cancelled, restocked)
