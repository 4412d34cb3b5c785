"""Customers' visits to the shop, read from the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopledger.sources.request_bodies import normalise_route

BROWSING = ("GET /products", "GET /categories", "GET /categories/{id}")
ORDERING = "POST /orders"


def customer_visits(request_log: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each customer's calls grouped into visits: a call more than ``gap`` after the one before starts a new one.

    ``steps`` lists the visit's routes in order.  ``outcome``: browsed_then_ordered if an ordering
    call follows a browsing one, else ordered, browsed or other.  Calls without a user are
    left out; of calls at the same time the one with the lower request_id comes first.
    """
    in_order = Window.partitionBy("user_id").orderBy("received_at", "request_id")
    starts = F.col("received_at") > F.lag("received_at").over(in_order) + F.lit(gap)
    calls = (request_log.where(F.col("user_id").isNotNull())
             .select("user_id", "received_at", "request_id",
                     normalise_route(F.col("method"), F.col("path")).alias("route"), starts.alias("starts"))
             .withColumn("visit", F.count_if("starts").over(in_order)))
    at = F.struct("received_at", "request_id")
    browsed = F.min(F.when(F.col("route").isin(*BROWSING), at))
    ordered = F.max(F.when(F.col("route") == ORDERING, at))
    outcome = (F.when(browsed < ordered, "browsed_then_ordered").when(ordered.isNotNull(), "ordered")
               .when(browsed.isNotNull(), "browsed").otherwise("other"))
    steps = F.transform(F.sort_array(F.collect_list(F.struct("received_at", "request_id", "route"))), lambda s: s["route"])
    return (calls.groupBy("user_id", "visit")
            .agg(F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"),
                 steps.alias("steps"), outcome.alias("outcome")).drop("visit"))
